"""Loads documents with arbitrary schemas into tables, without a predefined mapping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    flatten,
    inline,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
    transform,
    transform_keys,
    try_element_at,
    when,
)

from tagmill.functions.arrays import bind_once
from tagmill.functions.fields import ATTRIBUTES, TEXT
from tagmill.functions.outlines import elements
from tagmill.plans.adhoc.flatten import leaf_value, with_leaves
from tagmill.plans.adhoc.nodes import path_from_root
from tagmill.plans.landing import select_rejected_rows
from tagmill.session import empty_dataframe
from tagmill.sinks.evolving import EvolvingTables
from tagmill.sinks.scratch import materialize
from tagmill.sinks.tables import REJECTED_SUFFIX
from tagmill.sources.documents import FILE_KEY, error_reason, parse_files

WIDE_KEY_SCHEMA = "subject string, file_id bigint"
LINKED_KEY_SCHEMA = (
    "subject string, file_id bigint, row_no int,"
    " parent_subject string, parent_row_no int, parent_path string, item_pos int"
)


def _select_with_reason(parsed: DataFrame, content: Column) -> DataFrame:
    return parsed.select(
        *FILE_KEY, error_reason().alias("reason"), "root_name", content
    )


def load_wide(files: DataFrame, tables: EvolvingTables, load_name: str) -> None:
    """Load each valid file as one row of its root element's table, with a column per dotted path.

    Lists are stored as JSON. New paths evolve the table schema by adding columns, which are null in
    rows from earlier loads. Invalid files are recorded in `<base>_rejected`. An existing load with
    the same name is overwritten in all tables.
    """
    values = map_from_arrays("leaves.path", transform("leaves", leaf_value))
    non_null = map_filter(values, lambda _, value: value.isNotNull())
    validated = materialize(
        _select_with_reason(with_leaves(files), non_null.alias("values")), "wide-rows"
    )
    tables.keep(REJECTED_SUFFIX, select_rejected_rows(validated, *FILE_KEY), load_name)
    rows = validated.filter("reason IS NULL").selectExpr(
        "root_name AS subject", "file_id", "values"
    )
    tables.load(rows, load_name)


def _subject(node: Column) -> Column:
    """Return `root` for the root, else `root/name`, so same-named elements at any depth share a table."""
    return concat_ws("/", "root_name", when(node.depth > 0, node.node_name))


def _file_subjects(documents: DataFrame) -> DataFrame:
    """Return `(file_id, subject, repeats)` for each group of same-named siblings below a root."""

    def to_subject_struct(node: Column) -> Column:
        return struct(
            _subject(node).alias("subject"), (node.sibling_count > 1).alias("repeats")
        )

    first_siblings = F.filter(
        "nodes", lambda node: (node.depth > 0) & (node.sibling_pos == 0)
    )
    return documents.select(
        "file_id", inline(transform(first_siblings, to_subject_struct))
    )


def _with_promoted(documents: DataFrame, repeated_subjects: DataFrame) -> DataFrame:
    """Add `promoted`: the subjects that occur without repeating in a file but repeat elsewhere."""
    single_subjects = _file_subjects(documents).filter("NOT repeats").distinct()
    promoted = single_subjects.join(repeated_subjects, "subject", "left_semi").groupBy(
        "file_id"
    )
    promoted = materialize(
        promoted.agg(collect_set("subject").alias("promoted")), "promoted"
    )
    return documents.join(promoted, "file_id", "left")


def _locate_in_parent_row(node: Column) -> Column:
    """Return the number of a node's nearest ancestor row and the node's path relative to it."""

    def locate_in_lineage(lineage: Column) -> Column:
        ancestors = F.slice(lineage, 1, node.depth)
        ancestor_rows = F.filter(
            ancestors, lambda ancestor: col("is_row")[ancestor.node_no]
        )
        parent_row = try_element_at(ancestor_rows, lit(-1))
        names = F.slice(lineage.node_name, parent_row.depth + 2, node.depth)
        return struct(
            parent_row.node_no.alias("holder_no"), array_join(names, "/").alias("path")
        )

    return bind_once(path_from_root(col("nodes"), node), locate_in_lineage)


def _map_entries(node: Column, path: Column) -> Column:
    """Return a node's text and attributes as map entries under `path`, which is null for a row."""
    text = create_map(coalesce(path, lit("#text")), node.node_text)
    attributes = transform_keys(
        node.attributes, lambda name, _: concat_ws("/", path, concat(lit("@"), name))
    )
    return map_entries(map_concat(text, attributes))


def _build_linked_row(node: Column) -> Column:
    """Build a node's row from its own values and those of the descendants inlined into it."""
    nodes = col("nodes")
    locations = col("places")
    is_row = col("is_row")
    location = locations[node.node_no]
    inlined_indices = F.filter(
        sequence(node.node_no, node.node_no + node.descendant_count),
        lambda i: ~is_row[i] & (locations[i].holder_no == node.node_no),
    )
    entries = concat(
        _map_entries(node, lit(None).cast("string")),
        flatten(
            transform(
                inlined_indices, lambda i: _map_entries(nodes[i], locations[i].path)
            )
        ),
    )
    values = map_from_entries(F.filter(entries, lambda entry: entry.value.isNotNull()))
    return struct(
        _subject(node).alias("subject"),
        "file_id",
        node.node_no.alias("row_no"),
        when(node.depth > 0, _subject(nodes[location.holder_no])).alias(
            "parent_subject"
        ),
        location.holder_no.alias("parent_row_no"),
        location.path.alias("parent_path"),
        node.sibling_pos.alias("item_pos"),
        values.alias("values"),
    )


def _build_linked_rows(documents: DataFrame) -> DataFrame:
    """Build a row for the root and for each element that repeats or is `promoted`.

    Values of all other elements are inlined into the nearest ancestor row. Their paths are joined
    with slashes, which cannot appear in an XML name.
    """

    def is_row(node: Column) -> Column:
        is_promoted = array_contains("promoted", _subject(node)).eqNullSafe(True)
        return (node.depth == 0) | (node.sibling_count > 1) | is_promoted

    row_nodes = F.filter("nodes", lambda node: col("is_row")[node.node_no])
    return (
        documents.withColumn("is_row", transform("nodes", is_row))
        .withColumn("places", transform("nodes", _locate_in_parent_row))
        .select(inline(transform(row_nodes, _build_linked_row)))
    )


def load_linked(files: DataFrame, tables: EvolvingTables, load_name: str) -> None:
    """Normalize valid files into a table per root and a table per repeated element.

    A row is keyed by `file_id` and `row_no`, and joins to its parent on `parent_row_no`. An element
    that repeats in any file gets its own rows in every file, even where it occurs once, so lists of
    any length and nesting are supported. Invalid files are recorded in `<base>_rejected`.

    This applies across loads, regardless of their order. `<base>_parsed` stores all their elements,
    and an earlier load is reprocessed if any of its elements has since started or stopped repeating.
    """
    parsed = parse_files(files, nodes=elements(node_text=TEXT, attributes=ATTRIBUTES))
    stored = tables.keep(
        "_parsed", _select_with_reason(parsed, col("nodes")), load_name
    )

    def filter_by_load(rows: DataFrame, name: str) -> DataFrame:
        return rows.filter(col("load_name") == name).drop("load_name")

    tables.keep(
        REJECTED_SUFFIX,
        select_rejected_rows(filter_by_load(stored, load_name), *FILE_KEY),
        load_name,
    )
    by_subject = _file_subjects(filter_by_load(stored, load_name)).groupBy("subject")
    all_subjects = tables.keep(
        "_subjects", by_subject.agg(bool_or("repeats").alias("repeats")), load_name
    )
    repeats_in_any_load = bool_or("repeats").over(Window.partitionBy("subject"))
    target_subjects = materialize(
        all_subjects.withColumn("repeats", repeats_in_any_load), "subjects"
    )

    def normalize_load(name: str) -> DataFrame:
        """Write a load's rows, and only then record which subjects were treated as repeated."""
        subjects = filter_by_load(target_subjects, name)
        documents = filter_by_load(stored, name).filter("reason IS NULL")
        tables.load(
            _build_linked_rows(_with_promoted(documents, subjects.filter("repeats"))),
            name,
        )
        return tables.keep("_split_by", subjects, name)

    stale_loads = (
        target_subjects.subtract(normalize_load(load_name))
        .select("load_name")
        .distinct()
    )
    for stale_load in stale_loads.collect():
        normalize_load(stale_load.load_name)


def read_loaded_tables(tables: EvolvingTables, key_schema: str) -> DataFrame:
    """Union all loaded tables into `table_name`, the `key_schema` columns and `values`."""
    empty_df = empty_dataframe(
        tables.spark, f"table_name string, {key_schema}, values map<string, string>"
    )
    table_dfs = [
        tables.spark.table(table.name).select(
            lit(table.name.rpartition(".")[2]), *empty_df.columns[1:-1], table.values()
        )
        for table in tables.layout().values()
    ]
    return reduce(DataFrame.union, table_dfs, empty_df)
