"""Default dates and table locations for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tagmill.sinks.scratch import create_scratch_database
from tagmill.sinks.tables import Run

DateRange = tuple[date | None, date | None]

# Cutoff date for comparing old and new deliveries.
SPLIT_DATE = date(2024, 11, 4)
# Models train on data before this date and predict the rest.
HOLDOUT_START = date(2024, 11, 11)
# Arrival date ranges of the merge batches. The middle range comes last, as late-arriving data.
BATCHES: tuple[DateRange, ...] = (
    (None, date(2024, 11, 1)),
    (date(2024, 11, 10), None),
    (date(2024, 11, 1), date(2024, 11, 10)),
)


def scratch_table_name(spark: SparkSession, table: str) -> str:
    """Create a scratch database and return the qualified name of `table` in it."""
    return f"{create_scratch_database(spark)}.{table}"


def scratch_run(spark: SparkSession, base: str) -> Run:
    """Create a run in a new scratch database, stamped with the current time."""
    return Run.stamped(spark, scratch_table_name(spark, base))
