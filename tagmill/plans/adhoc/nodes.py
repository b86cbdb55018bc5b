"""Parses documents into arrays of nodes with parent links, and queries them by tree traversal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    col,
    get,
    inline,
    lit,
    posexplode,
    transform,
)

from tagmill.functions.casts import to_number
from tagmill.functions.fields import ATTRIBUTES, TEXT, Field, attribute, first
from tagmill.functions.outlines import elements
from tagmill.sources.documents import good, parse_files


def with_nodes(files: DataFrame, **fields: Field) -> DataFrame:
    """Return the valid files, each with a `nodes` array of all its elements and their `fields`."""
    return good(parse_files(files, nodes=elements(**fields)))


def path_from_root(nodes: Column, node: Column) -> Column:
    """Return the nodes from the root down to `node`."""
    node_numbers = aggregate(
        array_repeat(lit(0), node.depth),
        array(node.node_no),
        lambda acc, _: array_prepend(acc, get(nodes, acc[0]).parent_no),
    )
    return transform(node_numbers, lambda node_no: get(nodes, node_no))


def build_node_table(files: DataFrame) -> DataFrame:
    """Return one row per element. Its descendants are the next `descendant_count` node numbers."""
    attributes_sql = "to_json(map_from_entries(sort_array(map_entries(attributes))))"
    return (
        with_nodes(files, node_text=TEXT, attributes=ATTRIBUTES)
        .select("file_id", inline("nodes"))
        .selectExpr(
            "file_id",
            "node_no",
            "parent_no",
            "depth",
            "node_name",
            "node_text",
            f"IF(size(attributes) > 0, {attributes_sql}, NULL) AS attributes_json",
            "descendant_count",
        )
    )


def find_records(files: DataFrame, name: str, **fields: Field) -> DataFrame:
    """Return `record_no`, `path` and `fields` for each element named `name`, at any depth.

    `ancestors` contains the same fields for the enclosing elements, nearest first.
    """
    matching_nodes = F.filter("nodes", lambda node: node.node_name == name)
    # Build lineages before exploding to avoid copying the full node array into every row.
    lineages = transform(
        matching_nodes, lambda node: path_from_root(col("nodes"), node)
    )
    return (
        with_nodes(files, **fields)
        .select("file_id", posexplode(lineages).alias("record_no", "lineage"))
        .selectExpr(
            "file_id",
            "record_no",
            "array_join(lineage.node_name, '.') AS path",
            *[f"element_at(lineage, -1).{field} AS {field}" for field in fields],
            "slice(reverse(lineage), 2, size(lineage)) AS ancestors",
        )
    )


def find_books_with_shelf(files: DataFrame) -> DataFrame:
    """Return every book, at any depth, with the label of its nearest enclosing shelf."""
    books = find_records(
        files,
        "book",
        book_id=attribute("id"),
        title=first("title", TEXT),
        price=first("price", TEXT),
        label=attribute("label"),
    )
    shelf = get(F.filter("ancestors", lambda node: node.node_name == "shelf"), 0)
    return books.select(
        "file_id",
        col("record_no").alias("book_no"),
        "path",
        "book_id",
        "title",
        to_number(col("price")).alias("price"),
        shelf.label.alias("shelf_label"),
    )
