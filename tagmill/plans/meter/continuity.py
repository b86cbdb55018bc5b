"""Per-channel time series checks: gaps, stuck values and register reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    exists,
    expr,
    isnull,
    lag,
    lead,
    regexp_replace,
    struct,
    when,
)

from tagmill.functions.clock import DAY, HOUR, as_timestamp_columns, floor_to
from tagmill.operators.timeline import Timeline, max_before, min_after
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    IMPORT_SUFFIX,
    IS_REGISTER,
    SET_KEY,
    get_current_sets,
    get_interval_readings,
    explode_readings,
    slot_boundary,
    get_current_sets_with_values,
)
from tagmill.plans.meter.usage import KWH_DECIMALS
from tagmill.sinks.scratch import materialize


def _epoch_day(seconds_col: str) -> Column:
    """Floor epoch seconds to the start of the day.

    Daily blocks limit skew: even a hot channel has at most one current set per second.
    """
    return floor_to(col(seconds_col), DAY)


def find_coverage_gaps(files: DataFrame) -> DataFrame:
    """Return each `gap` or `overlap` in the time covered by a channel's current sets."""
    timeline = Timeline([CHANNEL_ID], ["period_start"], [_epoch_day("period_start")])
    spans = (
        timeline.with_running(
            get_current_sets(files), reach=max_before(col("period_end"))
        )
        .filter("period_start != reach")
        .selectExpr(
            CHANNEL_ID,
            "IF(period_start > reach, 'gap', 'overlap') AS span_kind",
            "least(period_start, reach) AS span_start",
            "IF(period_start > reach, period_start, least(reach, period_end)) AS span_end",
        )
    )
    duration = expr("span_end - span_start AS span_seconds")
    return spans.select(
        CHANNEL_ID,
        "span_kind",
        *as_timestamp_columns("span_start", "span_end"),
        duration,
    )


def _split_sets_by_day(files: DataFrame) -> DataFrame:
    """Return one row per set and `day`, with the `values` of the slots starting on that day.

    `first_pos` is the slice's offset within the set; `last_slot` is its last slot's start time.
    """
    day = _epoch_day("slot_start")
    ends_day_or_set = (_epoch_day("slot_end") > day) | expr("slot_end = period_end")
    # The inverse of `slot_boundary`, rounded up.
    first_pos = """
        IF(day <= period_start, 0,
           int(((day - period_start) * size(values) - 1) div (period_end - period_start)) + 1)"""
    return (
        get_interval_readings(files, with_values=True)
        .filter(ends_day_or_set)
        .withColumn("day", day)
        .withColumn("first_pos", expr(first_pos))
        .selectExpr(
            *SET_KEY,
            "period_end",
            "size(values) AS slots",
            "day",
            "first_pos",
            "slot_start AS last_slot",
            "slice(values, first_pos + 1, reading_pos - first_pos + 1) AS values",
        )
    )


def _select_gaps_and_neighbours(sets_by_day: DataFrame) -> DataFrame:
    """Select the null readings and every candidate for their nearest non-null neighbour.

    On days where a channel has no gaps, the candidates are its first and last readings. On other
    days, they are next to a gap, at either end of a set's `values`, or in an overlapping set.
    """
    day_window = Window.partitionBy(CHANNEL_ID, "day").orderBy("period_start")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_previous_end = F.max("period_end").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead("period_start").over(day_window)
    sets = sets_by_day.withColumns(
        {
            "overlaps": (max_previous_end > col("period_start"))
            | (next_start < col("period_end")),
            "day_has_gap": bool_or(exists("values", isnull)).over(full_day_window),
            "day_first_slot": F.min(expr(slot_boundary("first_pos", "slots"))).over(
                full_day_window
            ),
            "day_last_slot": F.max("last_slot").over(full_day_window),
        }
    )
    is_gap_or_neighbour = """
        IF(day_has_gap,
           overlaps OR reading_value IS NULL
             OR get(values, pos - 1) IS NULL OR get(values, pos + 1) IS NULL,
           slot_start IN (day_first_slot, day_last_slot))"""
    return (
        sets.selectExpr("*", "posexplode(values) AS (pos, reading_value)")
        .withColumn("reading_pos", expr("first_pos + pos"))
        .withColumn("slot_start", expr(slot_boundary("reading_pos", "slots")))
        .filter(is_gap_or_neighbour)
        .select(*SET_KEY, "day", "reading_pos", "slot_start", "reading_value")
    )


def interpolate_gaps(files: DataFrame) -> DataFrame:
    """Return each null interval reading with a value interpolated from its nearest neighbours."""
    order_by = ["slot_start", "period_start", "reading_pos"]
    is_missing = col("reading_value").isNull()
    non_null_reading = when(~is_missing, struct(*order_by, "reading_value"))
    readings = _select_gaps_and_neighbours(_split_sets_by_day(files))
    gaps = Timeline([CHANNEL_ID], order_by, [col("day")]).with_running(
        readings,
        keep=is_missing,
        before=max_before(non_null_reading),
        after=min_after(non_null_reading),
    )
    interpolation_sql = """
        IF(after.slot_start = before.slot_start, before.reading_value,
           before.reading_value + (after.reading_value - before.reading_value)
             * (slot_start - before.slot_start) / (after.slot_start - before.slot_start))"""
    return gaps.select(
        CHANNEL_ID,
        *as_timestamp_columns("period_start"),
        "reading_pos",
        *as_timestamp_columns("slot_start"),
        col("before.reading_value").alias("previous_value"),
        col("after.reading_value").alias("next_value"),
        expr(interpolation_sql).alias("filled_value"),
    )


def _find_runs_within_sets(sets: DataFrame, min_seconds: int) -> DataFrame:
    """Find each set's runs of equal values that last at least `min_seconds` or touch its boundary.

    Each null reading forms its own run and is never merged with another.
    """
    run_boundaries_sql = """
        filter(sequence(0, size(values)),
               pos -> (get(values, pos) = get(values, pos - 1)) IS NOT TRUE)"""
    return (
        sets.withColumn("breaks", expr(run_boundaries_sql))
        .selectExpr(
            "*", "posexplode(slice(breaks, 2, size(breaks))) AS (run_no, end_pos)"
        )
        .withColumn("reading_pos", expr("breaks[run_no]"))
        .selectExpr(
            "*",
            f"{slot_boundary('reading_pos')} AS run_start",
            f"{slot_boundary('end_pos')} AS run_end",
            "values[reading_pos] AS stuck_value",
            "end_pos - reading_pos AS reading_count",
        )
        .filter(
            f"run_no = 0 OR end_pos = size(values) OR run_end - run_start >= {min_seconds:d}"
        )
        .selectExpr(
            CHANNEL_ID,
            "struct(period_start, reading_pos) AS place",
            "run_no = 0 AS open_start",
            "end_pos = size(values) AS open_end",
            "run_start",
            "run_end",
            "stuck_value",
            "reading_count",
        )
    )


def _merge_adjacent_runs(runs: DataFrame, block_key: Column) -> DataFrame:
    """Merge contiguous runs of the same value within each channel and block.

    `open_start` and `open_end` mark run boundaries not yet compared with the adjacent run. After
    merging, only the two outer boundaries of each block can still be open.
    """
    block_window = Window.partitionBy(CHANNEL_ID, "block").orderBy("place")
    previous_run = lag(struct("open_end", "run_end", "stuck_value")).over(block_window)
    starts_new_run = expr("""
        (open_start AND previous.open_end AND run_start = previous.run_end
         AND stuck_value = previous.stuck_value) IS NOT TRUE""")
    return (
        runs.withColumn("block", block_key)
        .withColumns(
            {"previous": previous_run, "following": lead("place").over(block_window)}
        )
        .withColumn("run_no", count_if(starts_new_run).over(block_window))
        .groupBy(CHANNEL_ID, "block", "run_no")
        .agg(
            F.min("place").alias("place"),
            expr("bool_or(open_start AND previous IS NULL) AS open_start"),
            expr("bool_or(open_end AND following IS NULL) AS open_end"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("reading_count").alias("reading_count"),
        )
    )


def find_stuck_runs(files: DataFrame, min_seconds: int = 18 * HOUR) -> DataFrame:
    """Find contiguous runs of at least `min_seconds` in which a channel repeats the same value.

    Runs are detected within sets, merged within days, then merged across days. This limits skew:
    a channel's cross-day window partition receives at most two rows per day.
    """
    sets = get_current_sets_with_values(files).filter(f"NOT {IS_REGISTER}")
    daily_runs = _merge_adjacent_runs(
        _find_runs_within_sets(sets, min_seconds), _epoch_day("place.period_start")
    )
    runs = _merge_adjacent_runs(
        daily_runs, expr("IF(open_start OR open_end, NULL, block)")
    )
    return runs.filter(
        f"reading_count >= 2 AND run_end - run_start >= {min_seconds:d}"
    ).select(
        CHANNEL_ID,
        *as_timestamp_columns("run_start", "run_end"),
        "stuck_value",
        "reading_count",
    )


def _compute_register_deltas(sets: DataFrame) -> DataFrame:
    """Compute the time span and kWh delta between consecutive reads of each register."""
    register_reads = (
        sets.filter(IS_REGISTER)
        .selectExpr(
            f"{CHANNEL_ID} AS register_id",
            "period_start",
            "period_end AS to_time",
            "try_element_at(array_compact(values), -1) AS total",
        )
        .filter("total IS NOT NULL")
    )
    timeline = Timeline(
        ["register_id"], ["to_time", "period_start"], [_epoch_day("to_time")]
    )
    return (
        timeline.with_previous(register_reads, "previous", struct("to_time", "total"))
        .filter("previous IS NOT NULL")
        .selectExpr(
            "register_id",
            "period_start",
            "previous.to_time AS from_time",
            "to_time",
            f"round(total - previous.total, {KWH_DECIMALS}) AS register_kwh",
        )
    )


def _sum_usage_by_span(deltas: DataFrame, sets: DataFrame) -> DataFrame:
    """Sum each register's import channel usage into `interval_kwh`, per span that has readings.

    A register's spans do not overlap, so a reading can only fall in the latest span starting at or
    before its slot. This allows an as-of lookup instead of a range join that compares every pair.
    """
    import_channels = (
        deltas.filter("contains(register_id, ':')")
        .select(
            "register_id",
            regexp_replace("register_id", r":[^:]*\z", IMPORT_SUFFIX).alias(CHANNEL_ID),
        )
        .distinct()
    )
    readings = explode_readings(sets.join(import_channels, CHANNEL_ID)).filter(
        "reading_value IS NOT NULL"
    )
    events = (
        deltas.filter("from_time < to_time")
        .selectExpr(
            "register_id",
            "from_time AS slot_start",
            "struct(from_time, to_time) AS opens",
        )
        .unionByName(
            readings.select("register_id", "slot_start", "reading_value"),
            allowMissingColumns=True,
        )
    )
    # Span rows have a null `reading_value`, so they sort before readings with the same start time.
    timeline = Timeline(
        ["register_id"], ["slot_start", "reading_value"], [_epoch_day("slot_start")]
    )
    return (
        timeline.with_running(events, span=max_before(col("opens")))
        .filter("opens IS NULL AND slot_start < span.to_time")
        .groupBy("register_id", "span.from_time", "span.to_time")
        .agg(F.round(F.sum("reading_value"), KWH_DECIMALS).alias("interval_kwh"))
    )


def reconcile_registers(files: DataFrame, tolerance: float = 0.00055) -> DataFrame:
    """Compare each cumulative register delta with the imported energy metered over the same span.

    The `verdict` is `reset`, `no_data`, `match` or `mismatch`.
    """
    sets = materialize(get_current_sets_with_values(files), "current-sets")
    deltas = materialize(_compute_register_deltas(sets), "register-advances")
    verdict = (
        when(col("register_kwh") < 0, "reset")
        .when(col("interval_kwh").isNull(), "no_data")
        .when(expr("abs(register_kwh - interval_kwh)") < tolerance, "match")
        .otherwise("mismatch")
    )
    usage = _sum_usage_by_span(deltas, sets)
    return deltas.join(usage, ["register_id", "from_time", "to_time"], "left").select(
        "register_id",
        *as_timestamp_columns("period_start", "from_time", "to_time"),
        "register_kwh",
        "interval_kwh",
        verdict.alias("verdict"),
    )
