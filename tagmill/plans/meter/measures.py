"""The staging rule and the cast validation that a file must pass before it is staged.

Both operate on sets with `spans` (the StartTime and EndTime of each child) and `numbers` (the
raw string values of every attribute of every reading).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    flatten,
)

from tagmill.functions.casts import cast_error_message, wall_time
from tagmill.functions.fields import (
    ATTRIBUTE_VALUES,
    attribute,
    distinct,
    flatten_arrays,
)
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    HEADER_FIELDS,
    SPANS,
    each_reading,
    each_set,
    parse_interval_sets,
)

# The exclusive upper bound on staged values, and the columns that the load returns.
MEASURE_UPPER_BOUND = 2.0
MEASURE_COLUMNS = ("ch_timezone", CHANNEL_ID, "the_measure", "mon_start", "mon_end")
MEASURE_VALUES = flatten_arrays(each_reading(ATTRIBUTE_VALUES))
STAGED_FIELDS = {**HEADER_FIELDS, "sets": each_set(spans=SPANS, numbers=MEASURE_VALUES)}
# Cast validation only needs distinct values; most values and nearly all statuses repeat in a set.
VALIDATION_FIELDS = {
    **HEADER_FIELDS,
    "sets": each_set(spans=SPANS, numbers=distinct(MEASURE_VALUES)),
}


def date_cast_error(channels: Column) -> Column:
    """Return the cast error for the dates in an array of channels, or null if all are valid."""
    return cast_error_message(
        concat(channels.start_date, channels.end_date), "timestamp_ntz"
    )


def staging_cast_error(channels: Column, skip_repeats: bool = False) -> Column:
    """Return the first staging cast error for channels with `VALIDATION_FIELDS`, or null if none.

    `STAGED_FIELDS` retains duplicate numbers. `skip_repeats` deduplicates them before validation,
    which does not change the result.
    """
    sets = flatten(channels.sets)
    spans = flatten(sets.spans)
    numbers = flatten(sets.numbers)
    return coalesce(
        date_cast_error(channels),
        cast_error_message(concat(spans.start_time, spans.end_time), "timestamp_ntz"),
        cast_error_message(
            array_distinct(numbers) if skip_repeats else numbers, "double"
        ),
    )


def _with_period(sets: DataFrame) -> DataFrame:
    time_columns = {"mon_start": "period.start_time", "mon_end": "period.end_time"}
    parsed = sets.withColumns(
        {name: wall_time(col(source)) for name, source in time_columns.items()}
    )
    return parsed.filter("mon_start IS NOT NULL").drop("period")


def _filter_below(measures: DataFrame, upper_bound: float | None) -> DataFrame:
    measure = col("the_measure")
    return measures.filter(
        measure.isNotNull() if upper_bound is None else measure < upper_bound
    )


def _explode_measures(sets: DataFrame) -> DataFrame:
    return sets.selectExpr("* EXCEPT (numbers)", "explode(numbers) AS the_measure")


def stage_measures(
    sets: DataFrame,
    below: float | None = MEASURE_UPPER_BOUND,
    explode_fn: Callable[[DataFrame], DataFrame] = _explode_measures,
) -> DataFrame:
    """Return one row per child with a StartTime, Reading, and attribute value below the bound.

    The rule ignores attribute names, so a status code below the bound also becomes a measure.
    Use `select_low_values` for actual measurements only. The sets must have no `staging_cast_error`.
    `explode_fn` produces one row per attribute, with its raw string value in `the_measure`.
    """
    periods = _with_period(
        sets.selectExpr("* EXCEPT (spans)", "explode(spans) AS period")
    )
    raw_measures = explode_fn(periods)
    return _filter_below(
        raw_measures.withColumn("the_measure", col("the_measure").cast("double")), below
    )


def select_low_values(
    files: DataFrame,
    measure_attribute: str = "VALUE",
    below: float | None = MEASURE_UPPER_BOUND,
) -> DataFrame:
    """Return each Reading whose `measure_attribute` is a number below the bound, with its period.

    `below=None` disables the bound. Values that fail to cast are dropped without rejecting other rows.
    """
    periods = _with_period(
        parse_interval_sets(files, values=each_reading(attribute(measure_attribute)))
    )
    measures = periods.withColumn("the_measure", explode("values"))
    return _filter_below(measures, below).select(*MEASURE_COLUMNS)
