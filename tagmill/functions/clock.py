"""Time arithmetic that does not depend on the session time zone.

Jobs represent instants as UTC epoch seconds and output them as `timestamp_ntz`. Functions such as
`date_trunc` use the session time zone and shift timestamps around its DST transitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, floor, lit, pmod

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole epoch seconds, rounding down."""
    return floor((timestamp - expr(_EPOCH)).cast("decimal(18,6)")).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a `timestamp_ntz`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def as_timestamp_columns(*names: str) -> list[Column]:
    """Convert epoch-second columns to `timestamp_ntz`, keeping their names."""
    return [from_epoch_seconds(col(name)).alias(name) for name in names]


def floor_to(seconds: Column, unit: int) -> Column:
    """Round `seconds` down to a multiple of `unit`, such as `HOUR` or `DAY`."""
    return seconds - pmod(seconds, lit(unit))


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))
