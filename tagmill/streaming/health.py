"""Computes hourly health metrics for each feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.clock import from_epoch_seconds
from tagmill.operators.ranking import latest
from tagmill.sinks.store import Store
from tagmill.sources.deliveries import arrival_hour
from tagmill.sources.documents import FILE_KEY, parse_files
from tagmill.sources.feeds import Feed, union_across_feeds
from tagmill.streaming.follow import start_aggregate_stream, deduplicate_within_batches


def _file_sizes(feed: Feed, files: DataFrame) -> DataFrame:
    if feed.repeats_rows:
        files = deduplicate_within_batches(files, "file_id")
    sizes_df = parse_files(files, feed.root, records=feed.record_count()).select(
        *FILE_KEY,
        from_epoch_seconds(arrival_hour()).alias("hour_start"),
        "records",
        octet_length("xml_text").alias("bytes"),
    )
    return feed.once_per_file(sizes_df)


class FeedHealth(Store):
    """Stores counts of files, invalid files, records and bytes per feed and arrival hour."""

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return latest(df, ["feed", "hour_start"], ["file_count"])

    def hours(self) -> DataFrame:
        """Return the current hourly counts for each feed."""
        return self.current(
            "hours",
            "feed string, hour_start timestamp_ntz, file_count bigint, bad_files bigint,"
            " record_count bigint, byte_count bigint",
        )

    def start(
        self, streams: Mapping[Feed, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start one streaming query over the feeds' file streams; see `start_stream`."""
        hourly_metrics_df = (
            union_across_feeds(streams, _file_sizes)
            .groupBy("feed", "hour_start")
            .agg(
                count("*").alias("file_count"),
                count_if(col("records").isNull()).alias("bad_files"),
                F.sum(zeroifnull("records")).alias("record_count"),
                F.sum(zeroifnull("bytes")).alias("byte_count"),
            )
        )
        return start_aggregate_stream(
            hourly_metrics_df, self, "hours", trigger_interval
        )
