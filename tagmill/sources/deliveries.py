"""Delivery tables: Parquet with one row per delivered file and the XML document in a column."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tagmill.functions.clock import (
    HOUR,
    MINUTE,
    floor_to,
    timestamp_literal,
    to_epoch_seconds,
)

DELIVERY_SCHEMA = "file_id bigint, sender_id bigint, file_path string, arrived_at timestamp_ntz, xml_text string"
# Sort key for deliveries, oldest first. Records within a file are then ordered by document position.
DELIVERY_ORDER = ("arrived_at", "file_id")

_IDS_PER_BLOCK = 4096


def ensure_parallelism(files: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to use all cores. Large scans are not shuffled."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism)
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivery table at `path`."""
    return ensure_parallelism(spark.read.schema(DELIVERY_SCHEMA).parquet(path))


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream delivery rows from Parquet files as they arrive in `folder` or its subfolders."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def arrived(
    files: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter files by arrival time, from `since` (inclusive) to `before` (exclusive)."""
    if since:
        files = files.filter(col("arrived_at") >= timestamp_literal(since))
    if before:
        files = files.filter(col("arrived_at") < timestamp_literal(before))
    return files


def arrival_hour() -> Column:
    """Return a file's arrival time truncated to the hour, in epoch seconds."""
    return floor_to(to_epoch_seconds(col("arrived_at")), HOUR)


def delivery_blocks(*extra_order_columns: str) -> list[Column]:
    """Return block keys for a `Timeline` ordered by `arrived_at`, `extra_order_columns`, `file_id`.

    Bucketing by minute splits a skewed key, and ID ranges split files with the same arrival time.
    """
    id_bucket = expr(f"file_id div {_IDS_PER_BLOCK}")
    arrival_minute = floor_to(to_epoch_seconds(col("arrived_at")), MINUTE)
    return [arrival_minute, struct("arrived_at", *extra_order_columns, id_bucket)]
