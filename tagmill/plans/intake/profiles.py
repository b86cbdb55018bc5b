"""Data profiling by XML path: undeclared paths, schema drift and cardinality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    inline,
    size,
    when,
)

from tagmill.functions.clock import timestamp_literal
from tagmill.functions.outlines import paths
from tagmill.functions.sketches import distinct_sketch
from tagmill.sinks.scratch import materialize
from tagmill.sources.documents import good
from tagmill.sources.feeds import Feed, union_across_feeds


def _extract_path_values(feed: Feed, files: DataFrame) -> DataFrame:
    """Return one row per valid file and path with non-empty `values`."""
    parsed = good(feed.parse(files, paths=paths(with_values=True)))
    return parsed.select("arrived_at", inline("paths")).filter("size(values) > 0")


def find_undeclared_paths(files_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find populated paths that their feed does not declare and a fixed schema would drop."""

    def extract_undeclared(feed: Feed, files: DataFrame) -> DataFrame:
        return _extract_path_values(feed, files).filter(
            ~col("path").isin(feed.declared_paths())
        )

    return (
        union_across_feeds(files_by_feed, extract_undeclared)
        .groupBy("feed", "path")
        .agg(
            F.sum(size("values")).alias("value_count"),
            count("*").alias("file_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.min(array_min("values")).alias("example_value"),
        )
    )


def estimate_path_cardinalities(files_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the value count and approximate distinct count for each path."""
    estimate = hll_sketch_estimate(distinct_sketch(col("value")))
    return (
        union_across_feeds(files_by_feed, _extract_path_values)
        .withColumn("count", size("values"))
        .selectExpr("*", "posexplode(array_distinct(values)) AS (n, value)")
        .groupBy("feed", "path")
        .agg(
            expr("sum(count) FILTER (WHERE n = 0) AS value_count"),
            estimate.alias("estimate"),
        )
        .selectExpr(
            "* EXCEPT (estimate)", "least(estimate, value_count) AS distinct_estimate"
        )
    )


def detect_schema_drift(
    files_by_feed: Mapping[Feed, DataFrame], since: date
) -> DataFrame:
    """Return the paths that each sender has `added` or `removed` from the `since` cutoff onward.

    Only senders with valid files on both sides of the cutoff are compared.
    """

    def extract_sender_paths(feed: Feed, files: DataFrame) -> DataFrame:
        parsed = feed.parse(
            files.filter("sender_id IS NOT NULL"), paths=paths(with_values=False)
        )
        rows = good(parsed).select(
            "sender_id", "arrived_at", explode("paths.path").alias("path")
        )
        return rows.withColumn("is_root", col("path") == feed.root)

    path_stats = (
        union_across_feeds(files_by_feed, extract_sender_paths)
        .groupBy("feed", "sender_id", "path", "is_root")
        .agg(
            count("*").alias("file_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    change_kind = (
        when(col("first_arrived_at") >= timestamp_literal(since), "added")
        .when(col("last_arrived_at") < timestamp_literal(since), "removed")
        .alias("change_kind")
    )
    path_stats = materialize(path_stats.select("*", change_kind), "path-spans")
    # The root path is in every valid file, so it is unchanged only for senders spanning the cutoff.
    eligible_senders = path_stats.filter("is_root AND change_kind IS NULL").select(
        "feed", "sender_id"
    )
    return (
        path_stats.filter("change_kind IS NOT NULL")
        .join(eligible_senders, ["feed", "sender_id"], "left_semi")
        .select(
            "feed",
            "sender_id",
            "path",
            "change_kind",
            "file_count",
            "first_arrived_at",
            "last_arrived_at",
        )
    )
