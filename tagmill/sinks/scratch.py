"""Scratch storage and caching for intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tagmill.session import setting
from tagmill.sinks.tables import sql_string_literal

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tagmill-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith(("local[", "local-cluster[")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database under the scratch root and return its name."""
    name = f"scratch_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {sql_string_literal(scratch_path(spark, 'database'))}"
    )
    return name


def materialize(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back.

    This truncates the lineage, so the XML is parsed once however often the result is used. Unlike
    a checkpoint, the copy supports column pruning and gives downstream joins size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and observe `metric` during the write. A sum over no rows returns 0."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), prefix
    )
    return materialized_df, observation.get["measure"] or 0


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` for reuse by several writes within the block. Lost partitions are recomputed.

    `eager=False` saves a pass, but the first write then populates the cache and must finish before
    the others start.
    """
    # Without this setting, small shuffle partitions are not coalesced and each becomes a small file.
    with setting(rows.sparkSession, _CACHED_PLAN_PARTITIONING_KEY, "true"):
        rows.persist()
    try:
        if eager:
            # Populate the cache first, or concurrent writes would each compute the same rows.
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
