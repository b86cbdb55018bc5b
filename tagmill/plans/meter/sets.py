"""Parse channels, interval sets and readings into rows for jobs that read meter files directly.

A set's *period* is its first child with a StartTime, regardless of element name. A set is *timed*
if it has a channel id, at least one reading, and a period that ends after it starts. The latest
timed set per channel and period start is *current* and fully supersedes the others. *Interval
readings* are the readings of current, non-register sets.

Times are UTC epoch seconds. Readings stay in arrays until the sets have been deduplicated, so the
shuffle moves one row per set instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, transform

from tagmill.functions.casts import to_number, parse_utc_seconds
from tagmill.functions.fields import (
    Field,
    attribute,
    count,
    each_child,
    first,
    struct_of,
)
from tagmill.operators.lateral import unnest, with_columns_no_pushdown
from tagmill.operators.ranking import latest
from tagmill.sources.deliveries import DELIVERY_ORDER
from tagmill.sources.feeds import METER

CHANNEL_ID = "servicepointchannelid"
SET_KEY = (CHANNEL_ID, "period_start")
SET_POSITION_COLUMNS = ("file_id", "channel_pos", "set_pos")
SET_ORDER = (*DELIVERY_ORDER, "channel_pos", "set_pos")

IS_TIMED = f"{CHANNEL_ID} != '' AND reading_count > 0 AND period_end > period_start"
IS_REGISTER = "is_register <=> 'true'"
# A channel id is a service point followed by a suffix for the measurement type.
IMPORT_SUFFIX = ":1"
EXPORT_SUFFIX = ":2"

HEADER_FIELDS = {
    CHANNEL_ID: first("ChannelID", attribute("ServicePointChannelID")),
    "ch_timezone": attribute("TimeZone"),
    "is_register": attribute("IsRegister"),
    "start_date": attribute("StartDate"),
    "end_date": attribute("EndDate"),
}
SPANS = each_child(
    None, struct_of(start_time=attribute("StartTime"), end_time=attribute("EndTime"))
)


def each_set(**fields: Field) -> Field:
    """Build a channel-level array field that extracts `fields` from each set."""
    return each_child(
        "ContiguousIntervalSet", struct_of(**fields), under="ContiguousIntervalSets"
    )


def each_reading(field: Field) -> Field:
    """Build a set-level array field that extracts `field` from each reading."""
    return each_child("Reading", field, under="Readings")


VALUES = each_reading(attribute("VALUE"))
STATUSES = each_reading(attribute("STATUSREF"))
DECLARED_COUNT = attribute("NumberOfReadings")
_READING_COUNT = first("Readings", count("Reading"))


def channel_fields(**set_fields: Field) -> dict[str, Field]:
    """Return the channel header fields, plus `sets` with `spans`, `reading_count` and `set_fields`."""
    return {
        **HEADER_FIELDS,
        "sets": each_set(spans=SPANS, reading_count=_READING_COUNT, **set_fields),
    }


def explode_sets(channels: DataFrame, outer: bool = False) -> DataFrame:
    """Explode rows with `channel_fields` to one row per set, parsing its period and any `values`.

    The `period` struct retains the raw start and end times. `outer` keeps rows without sets.
    """
    sets = unnest(channels, "sets", "set_pos", outer=outer).selectExpr(
        "* EXCEPT (spans, reading_count)",
        "get(filter(spans, span -> span.start_time IS NOT NULL), 0) AS period",
        "coalesce(reading_count, 0) AS reading_count",
    )
    casts = {
        "period_start": parse_utc_seconds(col("period.start_time")),
        "period_end": parse_utc_seconds(col("period.end_time")),
    }
    if "values" in sets.columns:
        casts["values"] = transform("values", to_number)
    return with_columns_no_pushdown(sets, **casts)


def parse_interval_sets(files: DataFrame, **set_fields: Field) -> DataFrame:
    """Parse every set in the valid files, including duplicate and superseded sets."""
    return explode_sets(METER.records(files, **channel_fields(**set_fields)))


def get_current_sets(files: DataFrame, *columns: str, **set_fields: Field) -> DataFrame:
    """Return the current sets, including registers.

    The result includes `set_fields` and the given `columns` from `parse_interval_sets`.
    """
    timed_sets = parse_interval_sets(files, **set_fields).filter(IS_TIMED)
    output_columns = [*SET_KEY, "period_end", *columns, *set_fields]
    return latest(
        timed_sets.select(*output_columns, *SET_ORDER), SET_KEY, SET_ORDER
    ).select(output_columns)


def slot_boundary(position: str, slot_count: str = "size(values)") -> str:
    """Return SQL for the start of slot `position` in a period split into `slot_count` equal slots."""
    return (
        f"period_start + (({position}) * (period_end - period_start)) div {slot_count}"
    )


def explode_readings(sets: DataFrame, with_values: bool = False) -> DataFrame:
    """Explode non-register sets to one row per reading, with its value and time slot.

    `with_values` keeps the set's full `values` array on each row. Trim it before any shuffle.
    """
    return (
        sets.filter(f"NOT {IS_REGISTER}")
        .select("*", posexplode("values").alias("reading_pos", "reading_value"))
        .selectExpr(
            (
                "* EXCEPT (is_register)"
                if with_values
                else "* EXCEPT (values, is_register)"
            ),
            f"{slot_boundary('reading_pos')} AS slot_start",
            f"{slot_boundary('reading_pos + 1')} AS slot_end",
        )
    )


def get_current_sets_with_values(
    files: DataFrame, *columns: str, **set_fields: Field
) -> DataFrame:
    """Return the current sets with the columns that `explode_readings` requires."""
    return get_current_sets(files, "is_register", *columns, values=VALUES, **set_fields)


def get_interval_readings(
    files: DataFrame,
    *columns: str,
    with_status: bool = False,
    with_values: bool = False,
) -> DataFrame:
    """Return the interval readings with `columns` from their sets and, optionally, `status_ref`.

    See `explode_readings` for `with_values`.
    """
    if not with_status:
        return explode_readings(
            get_current_sets_with_values(files, *columns), with_values
        )
    readings = explode_readings(
        get_current_sets_with_values(files, *columns, statuses=STATUSES), with_values
    )
    return readings.selectExpr(
        "* EXCEPT (statuses)", "statuses[reading_pos] AS status_ref"
    )


def get_numeric_readings(
    files: DataFrame, *columns: str, with_status: bool = False
) -> DataFrame:
    """Return the interval readings with a numeric VALUE."""
    readings = get_interval_readings(files, *columns, with_status=with_status)
    return readings.filter("reading_value IS NOT NULL")


def get_import_readings(files: DataFrame, *columns: str) -> DataFrame:
    """Return the numeric readings of channels that measure imported energy."""
    return get_numeric_readings(files, *columns).filter(
        col(CHANNEL_ID).endswith(IMPORT_SUFFIX)
    )
