"""Flattens documents with no common schema. Each is processed within its row, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    split,
    transform,
    when,
)

from tagmill.functions.fields import TREE
from tagmill.functions.outlines import LEAVES
from tagmill.functions.strings import json_string
from tagmill.operators.lateral import unnest
from tagmill.plans.landing import with_rejection_reason
from tagmill.sinks.tables import FLAT_SUFFIX, REJECTED_SUFFIX, Run
from tagmill.sources.documents import FILE_KEY, document_column, good, parse_files

# Placeholder for a list item in a row's JSON, which never contains this character unescaped.
_SEPARATOR = "\0"

# Sorting by path and then element order makes leaves with the same path adjacent, so
# deduplication can keep the last one.
_SORTED_LEAVES_SQL = """
    sort_array(transform(leaves, (leaf, n) ->
        named_struct('path', leaf.path, 'start', n, 'text', leaf.text, 'items', leaf.items)))"""
_DEDUPLICATED_LEAVES_SQL = """
    filter(
        transform(leaves, (leaf, n) ->
            named_struct('path', leaf.path, 'text', leaf.text, 'items', leaf.items,
                         'collided', leaf.path <=> get(leaves, n - 1).path)),
        (leaf, n) -> NOT leaf.path <=> get(leaves, n + 1).path)"""


def parse_json_trees(files: DataFrame) -> DataFrame:
    """Return each file's root name and JSON tree, with values verbatim; nulls for an invalid file."""
    return parse_files(files, tree_json=TREE).select(
        "file_id", "root_name", "tree_json"
    )


def with_leaves(files: DataFrame) -> DataFrame:
    """Parse files to `leaves`: one `text` or list of `items` per dotted path, sorted by path.

    If different keys produce the same path, keep the element that starts last and flag it `collided`.
    """
    return (
        parse_files(files, leaves=LEAVES)
        .withColumn("leaves", expr(_SORTED_LEAVES_SQL))
        .withColumn("leaves", expr(_DEDUPLICATED_LEAVES_SQL))
    )


def leaf_value(leaf: Column) -> Column:
    """Return a leaf's text, or its items as a JSON array."""
    json_array = concat(lit("["), array_join(leaf["items"], ","), lit("]"))
    return coalesce(json_array, leaf.text)


def flatten_to_paths(files: DataFrame) -> DataFrame:
    """Return one row per valid file and dotted path to a text value, attribute or list."""
    leaf = col("leaf")
    return (
        good(with_leaves(files))
        .select("file_id", explode("leaves").alias("leaf"))
        .select(
            "file_id",
            "leaf.path",
            leaf_value(leaf).alias("path_value"),
            leaf["items"].isNotNull().alias("is_list"),
            "leaf.collided",
        )
    )


def load_aligned_rows(files: DataFrame, run: Run) -> DataFrame:
    """Write and return one row per index of each file's lists, repeating its scalar values.

    `row_json` has a key for each dotted path. A file without lists produces one row. Invalid files,
    and those whose lists differ in length, go to the run's rejected table.
    """

    def to_json_member(leaf: Column) -> Column:
        value = when(leaf["items"].isNull(), json_string(leaf.text)).otherwise(
            _SEPARATOR
        )
        return concat(json_string(leaf.path), lit(":"), value)

    template = concat(
        lit("{"), array_join(transform("leaves", to_json_member), ","), lit("}")
    )
    parsed = with_leaves(files).withColumn("lists", array_compact("leaves.items"))
    parsed = parsed.withColumn(
        "lengths", expr("array_distinct(transform(lists, l -> size(l)))")
    )
    length_error = expr(
        "IF(size(lengths) > 1, 'uneven: lists of lengths ' || string(lengths), NULL)"
    )
    # Zip only the list items. Scalar values are added to each row after unnesting, so no cell
    # grows larger than its document. A rejected file keeps one row.
    zipped = expr("""IF(reason IS NULL,
        transform(sequence(0, coalesce(get(lengths, 0), 1) - 1), n -> transform(lists, l -> l[n])),
        NULL)""")
    validated = with_rejection_reason(parsed, length_error).withColumns(
        {"fragments": split(template, _SEPARATOR), "lists": zipped}
    )
    row_json = expr(
        "concat_ws('', zip_with(fragments, row_items, (f, i) -> f || nvl(i, '')))"
    )
    rows = unnest(validated, "lists", "row_pos", "row_items", True).withColumn(
        "row_json", row_json
    )
    run.write_split(
        rows,
        when(col("reason").isNull(), FLAT_SUFFIX).otherwise(REJECTED_SUFFIX),
        {
            FLAT_SUFFIX: ["file_id", "row_pos", "row_json"],
            REJECTED_SUFFIX: [*FILE_KEY, document_column(files), "reason"],
        },
    )
    return run.read(FLAT_SUFFIX)
