"""Tests comparing operators with standard window functions, pure Python and known results."""

import random
from datetime import date, datetime, timezone
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, to_json

from tagmill.operators.graph import find_chain_roots, connected_components
from tagmill.operators.lateral import flatten, unnest
from tagmill.operators.project import Projection, project
from tagmill.operators.reshape import flatten_structs, rename_paths, to_records
from tagmill.operators.timeline import (
    Timeline,
    lower_median,
    max_before,
    min_after,
    sum_before,
)
from tagmill.session import setting
from tests.brute_force.documents import group_by
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            time,
            rng.choice([None, *range(-5, 6)]),
        )
        for time in rng.sample(range(-500, 500), 300)
    ]
    return spark.createDataFrame(rows, "key string, time int, value int")


@pytest.mark.parametrize(
    "widths", [[], [1], [17], [10_000], [100, 10], [400, 40, 4]], ids=str
)
def test_timeline_matches_standard_window_functions(events, widths):
    value = col("value")
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.select(
        "*",
        lag(value).over(window),
        F.max(value).over(preceding_window),
        F.sum(value).over(preceding_window),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    timeline = Timeline(
        ["key"], ["time"], [floor(col("time") / width) for width in widths]
    )
    lagged_df = timeline.with_previous(events, "previous", value)
    running_aggs = {
        "most": max_before(value),
        "total": sum_before(value),
        "least": min_after(value),
    }

    assert_rows_equal(
        timeline.with_running(lagged_df, **running_aggs), collect_rows(expected_df)
    )
    filtered_df = timeline.with_running(lagged_df, keep=value > 3, **running_aggs)
    assert_rows_equal(filtered_df, collect_rows(expected_df.filter(value > 3)))


def test_lower_median(events):
    groups = group_by(collect_rows(events.dropna(subset="value")), lambda row: row[0])
    expected = [
        (key, median_low(row[2] for row in rows)) for key, rows in groups.items()
    ]
    assert_rows_equal(lower_median(events, ["key"], "value", 3), expected)


def test_connected_components_converge_on_long_paths_and_stars(spark):
    edges = [(f"path{n:03}", f"path{n + 1:03}") for n in range(150)]
    edges += [(f"star{n}", "star") for n in range(100)]
    edges += [(f"ring{n}", f"ring{(n + 1) % 20}") for n in range(20)] + [
        ("pair0", "pair1")
    ]
    random.Random(0).shuffle(edges)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        labels_df = connected_components(
            spark.createDataFrame(edges, "left string, right string")
        )

    components = group_by(collect_rows(labels_df), lambda row: row[1]).values()
    actual = [sorted(node for node, _ in rows) for rows in components]
    nodes = sorted({node for edge in edges for node in edge})
    assert sorted(actual) == sorted(group_by(nodes, lambda node: node[:4]).values())


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(300)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -6), (-6, -5)]
    roots_df = find_chain_roots(
        spark.createDataFrame(chain + cycles, "node int, parent int")
    )
    expected = [(*edge, 0, edge[0]) for edge in chain] + [
        (*edge, None, None) for edge in cycles
    ]
    assert_rows_equal(roots_df, expected)


def test_unnest_keeps_empty_and_null_arrays_only_if_outer(spark):
    df = spark.createDataFrame(
        [(1, [7, 7]), (2, []), (3, None)], "id int, items array<int>"
    )
    assert_rows_equal(unnest(df, "items", "pos", "item"), [(1, 0, 7), (1, 1, 7)])
    outer_df = unnest(df, "items", "pos", "item", outer=True)
    assert_rows_equal(
        outer_df, [(1, 0, 7), (1, 1, 7), (2, None, None), (3, None, None)]
    )


def test_chained_flatten_explodes_arrays_and_objects(spark):
    json_rows = [('[{"@a":"1","@b":"2"},"text",{"@a":"3"}]',), ('"scalar"',), (None,)]
    trees_df = spark.createDataFrame(json_rows, "json string").selectExpr(
        "parse_json(json) AS tree"
    )
    members_df = flatten(
        flatten(trees_df, col("tree"), "item"), col("item_value"), "member"
    )
    actual_df = members_df.selectExpr("item_pos", "member_key", "member_value::string")
    assert_rows_equal(actual_df, [(0, "@a", "1"), (0, "@b", "2"), (2, "@a", "3")])


def test_project_extracts_paths_and_casts_types(spark):
    tree_json = """{"@at": "2024-11-03T01:30:00-05:00", "n": ["007", {"#text": "x", "@u": "kg"}],
               "a.b": {"m:c": [{"d": "2024-02-29"}]}}"""
    records_df = spark.createDataFrame([(tree_json,)], "json string").selectExpr(
        "parse_json(json) AS tree"
    )
    columns = [
        Projection("text", ["n"]),
        Projection("number", ["n"], "double"),
        Projection("bad", ["n", 1, "#text"], "double"),
        Projection("unit", ["n", 1, "@u"]),
        Projection("wall", ["@at"], "timestamp_ntz"),
        Projection("instant", ["@at"], "timestamp"),
        Projection("day", ["a.b", "m:c", "d"], "date"),
        Projection("absent", ["N", *["deeper"] * 30], "double"),
        Projection("subtree", ["a.b", "m:c"], "variant"),
    ]
    projected_df = project(records_df, "tree", columns).withColumn(
        "subtree", to_json("subtree")
    )
    timestamps = datetime(2024, 11, 3, 1, 30), datetime(
        2024, 11, 3, 6, 30, tzinfo=timezone.utc
    )
    remaining_values = date(2024, 2, 29), None, '{"d":"2024-02-29"}', 1
    assert_rows_equal(
        projected_df, [("007", 7.0, None, "kg", *timestamps, *remaining_values)]
    )

    assert_rows_equal(
        project(records_df, "tree", columns[:2], strict=True), [("007", 7.0, 0)]
    )
    with pytest.raises(Exception, match="bad is no double: x"):
        project(records_df, "tree", columns, strict=True).collect()


def test_reshape_zips_arrays_and_repeats_scalars(spark):
    schema = "r struct<`@ns`: string, a: array<string>, deep: struct<b: array<string>>>"
    documents_df = spark.createDataFrame([(("n", ["1", "2"], (["x", "y"],)),)], schema)
    rename_map = {"r.@ns": "NS", "R.A": "ignored"}
    records_df = rename_paths(to_records(flatten_structs(documents_df)), rename_map)
    assert records_df.columns == ["NS", "r.a", "r.deep.b", "row_pos"]
    assert_rows_equal(records_df, [("n", "1", "x", 0), ("n", "2", "y", 1)])

    unequal_lengths_df = spark.createDataFrame([(("n", ["1", "2"], (["x"],)),)], schema)
    with pytest.raises(Exception, match="unequal length"):
        to_records(flatten_structs(unequal_lengths_df)).collect()
    with pytest.raises(ValueError, match="same dotted path"):
        flatten_structs(spark.createDataFrame([], "`a.b` string, a struct<b: string>"))
