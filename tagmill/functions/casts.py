"""Strict casts from XML text that accept one format per type and return null for anything else.

Spark's built-in casts are too lenient for source data: they accept `NaN` and `1d` as numbers and a
bare year as a date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    replace,
    substring,
    timestamp_seconds,
    when,
)

from tagmill.functions.clock import to_epoch_seconds

_NUMBER_PATTERN = (
    r"\A[ \t\r\n]*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[ \t\r\n]*+\z"
)
_YEAR_MONTH_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = rf"\A{_YEAR_MONTH_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A({_YEAR_MONTH_DAY_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
_OFFSET_START = len("YYYY-MM-DDThh:mm:ss") + 1


def to_number(text: Column) -> Column:
    """Parse a finite decimal or scientific number as a double, ignoring surrounding whitespace."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def to_date(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD` string as a date."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def wall_time(text: Column) -> Column:
    """Parse a timestamp string as `timestamp_ntz`, dropping its UTC offset.

    The input must be a valid `YYYY-MM-DDThh:mm:ss` followed by `Z`, `+hh:mm` or `-hh:mm`.
    """
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def _parse_offset_suffix(text: Column) -> Column:
    suffix = replace(substring(text, _OFFSET_START, 6), lit("Z"), lit("+00:00"))
    return suffix.try_cast("interval hour to minute").cast("int")


def parse_offset_minutes(text: Column) -> Column:
    """Return a timestamp string's UTC offset in minutes, negative west of UTC."""
    return when(wall_time(text).isNotNull(), _parse_offset_suffix(text))


def parse_utc_seconds(text: Column) -> Column:
    """Parse a timestamp string as epoch seconds, applying its UTC offset."""
    return to_epoch_seconds(wall_time(text)) - _parse_offset_suffix(text) * 60


def instant(text: Column) -> Column:
    """Parse a timestamp string as `timestamp`, applying its UTC offset."""
    return timestamp_seconds(parse_utc_seconds(text))


CASTS_BY_TYPE = {
    "string": lambda text: text,
    "double": to_number,
    "date": to_date,
    "timestamp_ntz": wall_time,
    "timestamp": instant,
}


def is_uncastable(text: Column, data_type: str) -> Column:
    """Check whether `text` is non-null but cannot be cast to `data_type`, a `CASTS_BY_TYPE` key."""
    return text.isNotNull() & CASTS_BY_TYPE[data_type](text).isNull()


def cast_error_message(texts: Column, data_type: str) -> Column:
    """Return an error message for the first uncastable value in an array, or null if none."""
    first_invalid = get(F.filter(texts, lambda text: is_uncastable(text, data_type)), 0)
    return concat(lit(f"uncastable: no {data_type}: "), first_invalid)
