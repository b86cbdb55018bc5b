"""Lists the tables written by previous loads."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagmill.functions.clock import timestamp_literal
from tagmill.session import empty_dataframe
from tagmill.sinks.tables import (
    FLAT_SUFFIX,
    RAW_SUFFIX,
    STAGE_SUFFIX,
    RUN_TIMESTAMP_FORMAT,
    Run,
)

_LAYERS = {RAW_SUFFIX: "raw", FLAT_SUFFIX: "flat", STAGE_SUFFIX: "stage"}
_RUN_NAME_PATTERN = re.compile(r"(\w+)_(\d{8}_\d\d_\d\d_\d\d)")
_SCHEMA = "table_name string, base_name string, run_time timestamp_ntz, layer string, row_count bigint"


def _count_rows_by_layer(run: Run) -> list[DataFrame]:
    run_name = run.name.rpartition(".")[2].lower()
    if not (name_match := _RUN_NAME_PATTERN.fullmatch(run_name)):
        return []
    run_time = timestamp_literal(datetime.strptime(name_match[2], RUN_TIMESTAMP_FORMAT))
    return [
        run.read(suffix).select(
            lit(run_name + suffix), lit(name_match[1]), run_time, lit(layer), count("*")
        )
        for suffix, layer in _LAYERS.items()
        if run.has(suffix)
    ]


def build_inventory(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """List each raw, flat and staging table of the timestamped `runs`, with its row count.

    `is_latest` marks the tables from each base name's latest run. Incomplete tables and
    rejected-file tables are excluded.
    """
    count_dfs = [df for run in runs for df in _count_rows_by_layer(run)]
    latest_run_time = F.max("run_time").over(Window.partitionBy("base_name"))
    return reduce(DataFrame.union, count_dfs, empty_dataframe(spark, _SCHEMA)).select(
        "table_name",
        "base_name",
        "run_time",
        "layer",
        (col("run_time") == latest_run_time).alias("is_latest"),
        "row_count",
    )
