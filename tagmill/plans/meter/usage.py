"""Time series and usage reports over the interval readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    length,
    median,
    when,
    zeroifnull,
)

from tagmill.functions.casts import to_number
from tagmill.functions.clock import (
    DAY,
    HOUR,
    as_timestamp_columns,
    floor_to,
    epoch_seconds_to_date,
    from_epoch_seconds,
)
from tagmill.functions.fields import ATTRIBUTES
from tagmill.operators.lateral import unnest
from tagmill.operators.ranking import top_n_per_key
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    IMPORT_SUFFIX,
    EXPORT_SUFFIX,
    SET_POSITION_COLUMNS,
    get_import_readings,
    each_reading,
    each_set,
    get_interval_readings,
    get_numeric_readings,
)
from tagmill.sources.feeds import METER

# Round sums before comparing them so that floating-point summation order does not affect results.
KWH_DECIMALS = 6
NORMAL_STATUS = "2"


def usage_day() -> Column:
    """Return the UTC date on which a reading's slot starts."""
    return epoch_seconds_to_date(col("slot_start")).alias("usage_day")


def _covered_seconds() -> Column:
    return expr("sum(slot_end - slot_start) AS covered_seconds")


def complete_day_usage(readings: DataFrame) -> DataFrame:
    """Return `usage_kwh` per channel and day, for days whose slots total exactly 24 hours."""
    return (
        readings.groupBy(CHANNEL_ID, usage_day())
        .agg(F.sum("reading_value").alias("usage_kwh"), _covered_seconds())
        .filter(col("covered_seconds") == DAY)
        .drop("covered_seconds")
    )


def unpivot_reading_attributes(files: DataFrame) -> DataFrame:
    """Unpivot all attributes of every Reading into rows, with their text and numeric values."""
    channels = METER.records(files, sets=each_set(readings=each_reading(ATTRIBUTES)))
    readings = unnest(
        unnest(channels, "sets", "set_pos"), "readings", "reading_pos", "reading"
    )
    return readings.select(
        *SET_POSITION_COLUMNS,
        "reading_pos",
        explode("reading").alias("attribute_name", "attribute_text"),
    ).withColumn("attribute_number", to_number(col("attribute_text")))


def interval_series(files: DataFrame) -> DataFrame:
    """Return every interval reading with its slot start and end in UTC."""
    return get_interval_readings(files, with_status=True).select(
        CHANNEL_ID,
        *as_timestamp_columns("period_start"),
        "reading_pos",
        *as_timestamp_columns("slot_start", "slot_end"),
        "reading_value",
        "status_ref",
    )


def daily_usage(files: DataFrame) -> DataFrame:
    """Aggregate usage, coverage, peak demand and abnormal status counts per channel and day."""
    return (
        get_numeric_readings(files, with_status=True)
        .groupBy(CHANNEL_ID, usage_day())
        .agg(
            count("*").alias("reading_count"),
            F.sum("reading_value").alias("usage_kwh"),
            _covered_seconds(),
            expr(
                f"max(try_divide(reading_value * {HOUR}, slot_end - slot_start)) AS peak_kw"
            ),
            count_if(~col("status_ref").eqNullSafe(NORMAL_STATUS)).alias(
                "flagged_count"
            ),
        )
    )


def _sum_by_channel_hour(readings: DataFrame, *keys: str) -> DataFrame:
    hour = floor_to(col("slot_start"), HOUR).alias("hour_start")
    return readings.groupBy(*keys, hour, CHANNEL_ID).agg(
        F.sum("reading_value").alias("kwh")
    )


def hourly_load(files: DataFrame) -> DataFrame:
    """Return imported energy per time zone label and UTC hour, with a 24-hour rolling mean."""
    hourly_totals = (
        _sum_by_channel_hour(get_import_readings(files, "ch_timezone"), "ch_timezone")
        .groupBy("ch_timezone", "hour_start")
        .agg(F.sum("kwh").alias("load_kwh"), count("*").alias("channel_count"))
    )
    # Each window partition has one row per hour, regardless of the number of meters in the zone.
    trailing_window = (
        Window.partitionBy("ch_timezone")
        .orderBy("hour_start")
        .rangeBetween(HOUR - DAY, 0)
    )
    with_mean = hourly_totals.withColumn(
        "trailing_mean", avg("load_kwh").over(trailing_window)
    )
    return with_mean.withColumn("hour_start", from_epoch_seconds(col("hour_start")))


def peak_shares(files: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's peak import hour, with its `top_n` channels and their shares of the load."""
    readings = get_import_readings(files).withColumn(
        "hour", floor_to(col("slot_start"), HOUR)
    )
    # Each hourly total is an extra row with a null channel that ranks first. A single pass then
    # yields the total and the top channels for every hour, from which the peaks are selected.
    hourly_sums = readings.groupingSets(
        [["hour", CHANNEL_ID], ["hour"]], "hour", CHANNEL_ID
    ).agg(F.round(F.sum("reading_value"), KWH_DECIMALS).alias("kwh"))
    order_by = [col(CHANNEL_ID).isNotNull(), desc("kwh"), CHANNEL_ID]
    ranked = top_n_per_key(hourly_sums, ["hour"], order_by, top_n + 1, "place")

    total = expr("IF(place = 1, struct(kwh, -hour AS earliness), NULL)")
    peak = F.max(total).over(Window.partitionBy(floor_to(col("hour"), DAY)))
    return (
        ranked.withColumn("peak", peak)
        .filter("hour = -peak.earliness AND place > 1")
        .withColumn("peak_hour", from_epoch_seconds(col("hour")))
        .selectExpr(
            "peak_hour",
            "place - 1 AS channel_rank",
            CHANNEL_ID,
            "kwh AS channel_kwh",
            "peak.kwh AS system_kwh",
            "try_divide(kwh, peak.kwh) AS share",
        )
    )


def net_usage(files: DataFrame) -> DataFrame:
    """Return imported, exported and net energy per service point and day."""
    channel = col(CHANNEL_ID)
    value = col("reading_value")
    import_kwh = F.sum(when(channel.endswith(IMPORT_SUFFIX), value))
    export_kwh = F.sum(when(channel.endswith(EXPORT_SUFFIX), value))
    return (
        get_numeric_readings(files)
        .filter(channel.endswith(IMPORT_SUFFIX) | channel.endswith(EXPORT_SUFFIX))
        .withColumn(
            "service_point", left(channel, length(channel) - len(IMPORT_SUFFIX))
        )
        .groupBy("service_point", usage_day())
        .agg(
            F.round(import_kwh, KWH_DECIMALS).alias("drawn_kwh"),
            F.round(export_kwh, KWH_DECIMALS).alias("fed_kwh"),
            F.round(
                zeroifnull(import_kwh) - zeroifnull(export_kwh), KWH_DECIMALS
            ).alias("net_kwh"),
        )
    )


def find_usage_outliers(
    files: DataFrame, mad_threshold: float = 5.0, min_days: int = 7
) -> DataFrame:
    """Return the complete days whose usage is an outlier for their channel.

    Outliers are more than `mad_threshold` median absolute deviations (MAD) from the channel median.
    """
    # Each window partition has one row per day.
    by_channel = Window.partitionBy(CHANNEL_ID)
    abs_deviation = expr("abs(usage_kwh - median_kwh)")
    return (
        complete_day_usage(get_numeric_readings(files))
        .withColumn("usage_kwh", F.round("usage_kwh", KWH_DECIMALS))
        .withColumns(
            {
                "median_kwh": median("usage_kwh").over(by_channel),
                "days": count("*").over(by_channel),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("mad_kwh", median(abs_deviation).over(by_channel))
        .filter(abs_deviation > mad_threshold * col("mad_kwh") + 10**-KWH_DECIMALS)
        .drop("days")
    )
