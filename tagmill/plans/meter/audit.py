"""Data quality checks on meter files, before any corrections are applied."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    min_by,
    size,
    struct,
    transform,
    when,
)

from tagmill.functions import casts
from tagmill.functions.clock import DAY, HOUR, to_epoch_seconds
from tagmill.operators.lateral import unnest, with_columns_no_pushdown
from tagmill.operators.timeline import lower_median
from tagmill.plans.meter.measures import (
    MEASURE_UPPER_BOUND,
    MEASURE_VALUES,
    staging_cast_error,
)
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    DECLARED_COUNT,
    HEADER_FIELDS,
    IS_TIMED,
    SET_POSITION_COLUMNS,
    VALUES,
    channel_fields,
    parse_interval_sets,
    explode_sets,
)
from tagmill.sinks.scratch import materialize
from tagmill.sources.deliveries import DELIVERY_ORDER
from tagmill.sources.documents import IS_VALID, document_column, good
from tagmill.sources.feeds import METER

_AUDIT_RULES = {
    "count_mismatch": "NOT declared_number <=> reading_count",
    "no_readings": "reading_count = 0",
    "no_channel_id": f"coalesce({CHANNEL_ID}, '') = ''",
    "bad_period": "(period_end > period_start) IS NOT TRUE",
    "outside_channel": "period_end > period_start"
    " AND (period_start < channel_start OR period_end > channel_end)",
}


def parse_channel_times(files: DataFrame) -> DataFrame:
    """Parse each channel's dates into local times and instants, with its UTC offset and duration."""
    start = col("start_date")
    end = col("end_date")
    channels = METER.records(
        files,
        start_date=HEADER_FIELDS["start_date"],
        end_date=HEADER_FIELDS["end_date"],
    )
    return channels.select(
        "file_id",
        "channel_pos",
        casts.wall_time(start).alias("wall_start"),
        casts.wall_time(end).alias("wall_end"),
        casts.instant(start).alias("instant_start"),
        casts.instant(end).alias("instant_end"),
        casts.parse_offset_minutes(start).alias("offset_minutes"),
        (casts.parse_utc_seconds(end) - casts.parse_utc_seconds(start)).alias(
            "elapsed_seconds"
        ),
    )


def audit_sets(files: DataFrame) -> DataFrame:
    """Check each interval set's count, period and channel, returning one row per rule violation."""
    findings = array(
        [when(expr(condition), name) for name, condition in _AUDIT_RULES.items()]
    )
    sets = parse_interval_sets(files, declared_count=DECLARED_COUNT).withColumns(
        {
            "declared_number": casts.to_number(col("declared_count")),
            "channel_start": casts.parse_utc_seconds(col("start_date")),
            "channel_end": casts.parse_utc_seconds(col("end_date")),
        }
    )
    finding = explode(array_compact(findings)).alias("finding")
    return sets.select(
        *SET_POSITION_COLUMNS, finding, CHANNEL_ID, "declared_count", "reading_count"
    )


def reconcile_readings(
    files: DataFrame, upper_bound: float = MEASURE_UPPER_BOUND
) -> DataFrame:
    """Count each valid file's readings by staging outcome.

    Every reading counts as one of `no_period`, `no_value`, `too_high` or `kept`. `stray_measures`
    counts other attributes that staging treats as measures. `rejected` files stage no rows.
    """
    fields = channel_fields(values=VALUES, numbers=MEASURE_VALUES)
    parsed = good(METER.parse(files, channels=METER.each_record(**fields)))
    sets_with_period = expr("""
        filter(flatten(channels.sets),
               one -> exists(one.spans, span -> span.start_time IS NOT NULL))""")

    def count_matching(array_col: str, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(array_col, predicate))

    typed = with_columns_no_pushdown(
        parsed,
        sets=flatten("channels.sets"),
        values=transform(flatten(sets_with_period["values"]), casts.to_number),
        numbers=transform(flatten(sets_with_period.numbers), casts.to_number),
    )
    reading_count = size(flatten("sets.values"))
    staged_count = count_matching("values", lambda value: value < upper_bound)
    counts = {
        "channel_count": size("channels"),
        "set_count": size("sets"),
        "reading_count": reading_count,
        "no_period": reading_count - size("values"),
        "no_value": count_matching("values", lambda value: value.isNull()),
        "too_high": count_matching("values", lambda value: value >= upper_bound),
        "kept": staged_count,
        "stray_measures": count_matching("numbers", lambda number: number < upper_bound)
        - staged_count,
    }
    return typed.select(
        "file_id",
        *[column.cast("long").alias(name) for name, column in counts.items()],
        staging_cast_error(col("channels")).isNotNull().alias("rejected"),
    )


def _build_sender_facts(files: DataFrame) -> DataFrame:
    """Return one row per interval set and at least one per file. Only timed sets have a `delay`."""
    parsed = METER.parse(files, channels=METER.each_record(**channel_fields()))
    parsed = parsed.selectExpr(
        "sender_id",
        *DELIVERY_ORDER,
        f"IF({IS_VALID}, sha2({document_column(files)}, 256), NULL) AS digest",
        "channels",
    )
    channels = unnest(parsed, "channels", "channel_pos", outer=True)
    delay = when(
        expr(IS_TIMED), to_epoch_seconds(col("arrived_at")) - col("period_end")
    )
    return explode_sets(channels, outer=True).select(
        "sender_id",
        *DELIVERY_ORDER,
        "digest",
        expr("coalesce(channel_pos, 0) = 0 AND coalesce(set_pos, 0) = 0 AS opens_file"),
        delay.alias("delay"),
    )


def score_senders(files: DataFrame, late_threshold_seconds: int = DAY) -> DataFrame:
    """Return each sender's invalid and resent file counts and arrival delay statistics.

    Delay is measured from the end of a timed set's period. A valid file counts as resent if any
    sender delivered identical content earlier.
    """
    facts = materialize(_build_sender_facts(files), "sender-facts")
    totals = facts.groupBy("sender_id").agg(
        expr("count_if(opens_file) AS file_count"),
        expr("count_if(opens_file AND digest IS NULL) AS bad_files"),
        count("delay").alias("timed_sets"),
        count_if(col("delay") > late_threshold_seconds).alias("late_sets"),
        F.max("delay").alias("max_delay"),
    )
    # Count digests by their first sender to avoid joining duplicates back to their originals.
    original_counts = (
        facts.filter("opens_file AND digest IS NOT NULL")
        .groupBy("digest")
        .agg(min_by("sender_id", struct(*DELIVERY_ORDER)).alias("first_sender"))
        .groupBy("first_sender")
        .agg(count("*").alias("originals"))
    )
    medians = lower_median(facts, ["sender_id"], "delay", HOUR).toDF(
        "sender", "median_delay"
    )
    return (
        totals.join(original_counts, expr("sender_id <=> first_sender"), "left")
        .join(medians, expr("sender_id <=> sender"), "left")
        .selectExpr(
            "sender_id",
            "file_count",
            "bad_files",
            "file_count - bad_files - coalesce(originals, 0) AS resent_files",
            "timed_sets",
            "late_sets",
            "median_delay",
            "max_delay",
        )
    )
