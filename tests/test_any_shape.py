"""Tests for loading arbitrary XML: every value must be recoverable from the output tables."""

from collections import Counter

import pytest

from tagmill.plans.adhoc import load
from tagmill.plans.adhoc.flatten import parse_json_trees, load_aligned_rows
from tagmill.plans.adhoc.nodes import build_node_table, find_books_with_shelf
from tagmill.queries import adhoc
from tagmill.sinks.evolving import EvolvingTables
from tagmill.sinks.tables import REJECTED_SUFFIX, Run
from tagmill.sources.deliveries import read_deliveries
from tests.brute_force.adhoc import flatten_tree
from tests.brute_force.documents import as_json, valid_files
from tests.helpers import (
    assert_rows_equal,
    run_with_schema_check,
    deliveries,
    get_physical_plan,
    collect_rows,
    table_names,
)


def test_wide_tables_contain_all_flattened_values(spark, data_dir):
    expected = [
        (file.id, path, as_json(value) if isinstance(value, list) else value)
        for file in valid_files(data_dir, "adhoc")
        for path, (value, _) in flatten_tree(file.root).items()
        if value is not None
    ]
    values_df = run_with_schema_check(adhoc.any_xml_wide_load, spark, data_dir)
    assert_rows_equal(values_df.select("file_id", "path", "path_value"), expected)


def test_schema_evolution_adds_columns_without_renaming(spark, database):
    tables = EvolvingTables(spark, f"{database}.wide")
    load.load_wide(deliveries(spark, "<r><note>1</note></r>"), tables, "first")
    second_batch_df = deliveries(
        spark, "<r><Note>2</Note><i>3</i><i/></r>", "<R/>", first_id=1
    )
    for _ in range(2):
        load.load_wide(second_batch_df, tables, "second")

    expected_tables = {"wide__r", "wide__r__2", "wide_layout", "wide_rejected"}
    assert table_names(spark, database) == expected_tables
    wide_df = spark.sql(
        f"SELECT file_id, R_NOTE, R_NOTE__2, R_I FROM {database}.wide__r"
    )
    assert_rows_equal(wide_df, [(0, "1", None, None), (1, None, "2", '["3",null]')])


@pytest.mark.parametrize(
    "limits", [{}, {"max_tables": 3, "max_columns": 2}], ids=["wide", "tight"]
)
def test_linked_tables_round_trip_all_values(spark, data_dir, database, limits):
    tables = EvolvingTables(spark, f"{database}.linked", **limits)
    load.load_linked(
        read_deliveries(spark, f"{data_dir}/adhoc_files.parquet"), tables, "all"
    )
    rows = load.read_loaded_tables(tables, load.LINKED_KEY_SCHEMA).collect()
    rows_by_key = {(row.file_id, row.row_no): row for row in rows}
    assert len(rows_by_key) == len(rows)
    if limits:
        assert len(tables.layout()) <= tables.max_tables + 1
    else:
        assert set(tables.layout()) == {row.subject for row in rows}

    def get_path_segments(row):
        if row.parent_row_no is None:
            return [row.subject]
        parent = rows_by_key[row.file_id, row.parent_row_no]
        assert parent.subject == row.parent_subject
        return get_path_segments(parent) + row.parent_path.split("/")

    reconstructed = Counter(
        (
            row.file_id,
            ".".join(get_path_segments(row) + path.split("/")).removesuffix(".#text"),
            value,
        )
        for row in rows
        for path, value in row["values"].items()
    )
    files = valid_files(data_dir, "adhoc")
    occurrences = [
        (file.id, *entry) for file in files for entry in file.root.occurrences()
    ]
    assert reconstructed == Counter(
        entry for entry in occurrences if entry[2] is not None
    )


def test_linked_load_returns_one_root_row_per_valid_file(spark, supplied_dir):
    roots_df = run_with_schema_check(
        adhoc.any_xml_linked_tables, spark, supplied_dir
    ).filter("row_no = 0")
    expected = [
        (file.id, file.root.name) for file in valid_files(supplied_dir, "adhoc")
    ]
    assert_rows_equal(roots_df.select("file_id", "subject"), expected)


def test_linked_tables_join_parents_and_children(spark, database):
    texts = (
        '<shop><shelf n="a"><in><item>1</item><item>2</item></in></shelf><shelf n="b"/></shop>',
        '<shop><shelf n="c"><item>3</item></shelf></shop>',
    )
    load.load_linked(
        deliveries(spark, *texts), EvolvingTables(spark, f"{database}.x"), "all"
    )
    joined_df = spark.sql(f"""
        SELECT shelf._N, item.item_pos, item._TEXT
        FROM {database}.x__shop_shelf AS shelf LEFT JOIN {database}.x__shop_item AS item
        ON item.file_id = shelf.file_id AND item.parent_row_no = shelf.row_no""")
    assert_rows_equal(
        joined_df, [("a", 0, "1"), ("a", 1, "2"), ("b", None, None), ("c", 0, "3")]
    )


def test_newly_repeated_element_is_backfilled_for_earlier_loads(spark, database):
    tables = EvolvingTables(spark, f"{database}.x")
    load.load_linked(deliveries(spark, "<r><i>1</i></r>"), tables, "first")
    load.load_linked(
        deliveries(spark, "<r><i>2</i><i>3</i></r>", first_id=1), tables, "second"
    )
    items_df = spark.sql(f"SELECT load_name, _TEXT FROM {database}.x__r_i")
    assert_rows_equal(items_df, [("first", "1"), ("second", "2"), ("second", "3")])
    assert_rows_equal(spark.sql(f"SELECT I FROM {database}.x__r"), [(None,), (None,)])


def test_creates_one_table_for_each_of_201_repeated_elements(
    spark, database, monkeypatch
):
    # Only write the last table to keep the test fast.
    requested_tables = []
    original_write = EvolvingTables._write

    def write_last_table_only(tables, table, *args):
        requested_tables.append(table.name)
        if table.name.endswith("_e99"):
            original_write(tables, table, *args)

    monkeypatch.setattr(EvolvingTables, "_write", write_last_table_only)
    items = "".join(f"<e{i}>x</e{i}>" for i in range(201))
    tables = EvolvingTables(spark, f"{database}.x")
    load.load_linked(
        deliveries(spark, f"<r>{items * 2}</r>", f"<r>{items}</r>"), tables, "all"
    )
    assert sum(".x__r_e" in name for name in requested_tables) == 201
    assert tables.layout()["r"].columns == {}
    assert_rows_equal(
        spark.table(f"{database}.x__r_e99").select("file_id"), [(0,), (0,), (1,)]
    )


@pytest.mark.parametrize("loader", [load.load_wide, load.load_linked])
def test_creates_one_column_for_each_of_1001_paths(spark, database, loader):
    text = "<r " + " ".join(f'a{i}="{i}"' for i in range(1001)) + "/>"
    tables = EvolvingTables(spark, f"{database}.x")
    loader(deliveries(spark, text), tables, "all")
    [row] = spark.table(f"{database}.x__r").collect()
    assert {int(row[name]) for name in tables.layout()["r"].columns.values()} == set(
        range(1001)
    )


@pytest.mark.parametrize("loader", [load.load_wide, load.load_linked])
def test_reload_removes_stale_rows_and_records_rejected_files(spark, database, loader):
    tables = EvolvingTables(spark, f"{database}.x")
    loader(deliveries(spark, "<old>1</old>", "<bad", "<new/>"), tables, "monday")
    loader(deliveries(spark, "<new>1</new>", "<new/>", None), tables, "monday")
    assert_rows_equal(spark.table(f"{database}.x__old"), [])
    assert_rows_equal(spark.table(f"{database}.x__new").select("file_id"), [(0,), (1,)])
    rejected_df = spark.table(f"{database}.x_rejected").select("file_id", "reason")
    assert_rows_equal(rejected_df, [(2, "missing: there is no document")])


def test_document_level_values_are_added_after_explode(spark, database, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Run, "write_split", lambda _, df, *args: plans.append(get_physical_plan(df))
    )
    monkeypatch.setattr(Run, "read", lambda *_: None)
    load_aligned_rows(deliveries(spark, "<r/>"), Run(spark, f"{database}.rows"))
    assert "AS row_json" in plans[0].partition("Generate posexplode")[0]


def test_mismatched_list_lengths_are_rejected_with_reason(spark, database):
    run = Run(spark, f"{database}.rows")
    aligned_df = load_aligned_rows(
        deliveries(spark, "<r><a/><a/><b/><b/><b/></r>", "<r", "<r/>"), run
    )
    assert_rows_equal(aligned_df, [(2, 0, '{"r":null}')])
    reasons_df = run.read(REJECTED_SUFFIX).selectExpr(
        "file_id", "substring_index(reason, ':', 1)"
    )
    assert_rows_equal(reasons_df, [(0, "uneven"), (1, "malformed")])


def test_deep_nesting_does_not_hit_recursion_limit(spark, database):
    depth = 1500
    nested_xml = (
        '<shelf label="top">'
        + "<s>" * depth
        + '<book id="x"/>'
        + "</s>" * depth
        + "</shelf>"
    )
    files_df = deliveries(spark, nested_xml)

    [(_, _, tree)] = collect_rows(parse_json_trees(files_df))
    assert tree == '{"@label":"top",' + '"s":{' * depth + '"book":{"@id":"x"}' + "}" * (
        depth + 1
    )
    assert_rows_equal(
        build_node_table(files_df).selectExpr("max(depth)"), [(depth + 1,)]
    )
    assert_rows_equal(
        find_books_with_shelf(files_df).select("book_id", "shelf_label"), [("x", "top")]
    )
