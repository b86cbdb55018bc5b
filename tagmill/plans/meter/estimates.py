"""Approximate quantiles and distinct counts using mergeable sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from tagmill.functions.casts import wall_time
from tagmill.functions.sketches import distinct_sketch
from tagmill.plans.meter.measures import MEASURE_UPPER_BOUND
from tagmill.plans.meter.sets import CHANNEL_ID, HEADER_FIELDS, get_numeric_readings
from tagmill.plans.meter.usage import usage_day
from tagmill.sources.feeds import METER

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_reading_quantiles(
    files: DataFrame, upper_bound: float = MEASURE_UPPER_BOUND
) -> DataFrame:
    """Return approximate reading quantiles and the count of values below `upper_bound` per day."""
    quantiles = percentile_approx(
        "reading_value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_numeric_readings(files)
        .groupBy(usage_day())
        .agg(
            count("*").alias("value_count"),
            count_if(col("reading_value") < upper_bound).alias("below_bound"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def build_daily_channel_sketches(files: DataFrame) -> DataFrame:
    """Return the record count and an HLL sketch of channel IDs per local date of StartDate."""
    channels = METER.records(
        files, **{name: HEADER_FIELDS[name] for name in (CHANNEL_ID, "start_date")}
    )
    return (
        channels.withColumn("report_day", wall_time(col("start_date")).cast("date"))
        .filter(f"{CHANNEL_ID} != '' AND report_day IS NOT NULL")
        .groupBy("report_day")
        .agg(
            count("*").alias("record_count"),
            distinct_sketch(col(CHANNEL_ID)).alias("sketch"),
        )
    )


def estimate_channels_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the approximate distinct channel count for an inclusive date range."""
    sketches_in_range = sketches.filter(col("report_day").between(first_day, last_day))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("channels")
    )


def estimate_active_channels(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct channel count for each day and its trailing seven-day window."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("report_day", "age").alias("report_day"))
        .agg(
            expr("sum(record_count) FILTER (WHERE age = 0) AS record_count"),
            expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_channels"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_channels"),
        )
        .filter("record_count IS NOT NULL")
    )
