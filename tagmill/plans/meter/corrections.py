"""Upsert late-arriving, resent and corrected interval sets, and report restated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, when

from tagmill.functions.clock import as_timestamp_columns
from tagmill.operators.lateral import unnest
from tagmill.operators.ranking import latest
from tagmill.plans.landing import select_rejected_rows
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    IS_TIMED,
    SET_KEY,
    SET_ORDER,
    SET_POSITION_COLUMNS,
    STATUSES,
    VALUES,
    channel_fields,
    parse_interval_sets,
    explode_sets,
)
from tagmill.sinks.scratch import cached
from tagmill.sinks.store import Store
from tagmill.sources.deliveries import DELIVERY_ORDER
from tagmill.sources.documents import error_reason
from tagmill.sources.feeds import METER

_POSITION_SCHEMA = "file_id bigint, channel_pos int, set_pos int"
_SET_SCHEMA = f"{CHANNEL_ID} string, period_start timestamp_ntz, arrived_at timestamp_ntz, {_POSITION_SCHEMA}"
_READING_SCHEMA = (
    f"{CHANNEL_ID} string, period_start timestamp_ntz, period_end timestamp_ntz, {_POSITION_SCHEMA},"
    " reading_pos int, reading_value double, status_ref string"
)


def _extract_sets_and_errors(files: DataFrame) -> DataFrame:
    """Return one row per set or invalid file. `reason` is null only for sets passing `IS_TIMED`."""
    fields = channel_fields(values=VALUES, statuses=STATUSES)
    parsed = METER.parse(files, channels=METER.each_record(**fields))
    parsed = parsed.select(*DELIVERY_ORDER, error_reason().alias("fault"), "channels")
    untimed_reason = f"IF({IS_TIMED}, NULL, 'untimed: it lacks a channel id, a reading or a sound period')"
    return (
        explode_sets(unnest(parsed, "channels", "channel_pos", outer=True), outer=True)
        .filter("fault IS NOT NULL OR set_pos IS NOT NULL")
        .select(
            expr(f"coalesce(fault, {untimed_reason}) AS reason"),
            CHANNEL_ID,
            *as_timestamp_columns("period_start", "period_end"),
            *SET_ORDER,
            "values",
            "statuses",
        )
    )


class CorrectedReadings(Store):
    """Store with one row per current reading. Merges are idempotent and order-independent.

    Corrections are spread across all days and channels, so overwriting the affected partitions
    would rewrite most of the table. The store uses merge-on-read instead: a batch appends the
    readings of its new or updated sets, plus an index row per set identifying the set it replaces.
    Superseded sets are filtered out at read time.
    """

    def _index(self) -> DataFrame:
        return self.appended(
            "sets", f"{_SET_SCHEMA}, replaces struct<{_POSITION_SCHEMA}>"
        )

    def _current(self, df: DataFrame) -> DataFrame:
        superseded = self._index().filter("replaces IS NOT NULL").select("replaces.*")
        return df.join(superseded, list(SET_POSITION_COLUMNS), "left_anti").select(
            df.columns
        )

    def readings(self) -> DataFrame:
        """Return the current readings with their source file and position."""
        return self._current(self.appended("readings", _READING_SCHEMA))

    def set_aside(self) -> DataFrame:
        """Return the invalid files and untimed sets rejected across all batches."""
        return self.appended(
            "set_aside", f"{_POSITION_SCHEMA}, reason string"
        ).distinct()

    def set_totals(self) -> DataFrame:
        """Return the count and sum of readings for each current set.

        Superseded sets are removed after aggregation, so the anti join shuffles sets, not readings.
        """
        # Positions only identify a set when `file_id` is not null.
        has_file_id = col("file_id").isNotNull()
        positions = {
            name: when(has_file_id, col(name)) for name in ("channel_pos", "set_pos")
        }
        totals = (
            self.appended("readings", _READING_SCHEMA)
            .withColumns(positions)
            .groupBy(*SET_KEY, "period_end", *SET_POSITION_COLUMNS)
            .agg(
                count("*").alias("reading_count"),
                F.sum("reading_value").alias("value_sum"),
            )
        )
        return self._current(totals).drop(*positions)

    def _winners(self, timed_sets: DataFrame) -> DataFrame:
        """Return the batch's latest set per key, if it is newer than every stored version."""
        stored_sets = self._index().join(
            timed_sets.select(*SET_KEY).distinct(), list(SET_KEY), "left_semi"
        )
        delivery_order = struct(*SET_ORDER)
        latest_stored = stored_sets.groupBy(*SET_KEY).agg(
            F.max(delivery_order).alias("held")
        )
        return (
            latest(timed_sets, SET_KEY, SET_ORDER)
            .join(latest_stored, list(SET_KEY), "left")
            .filter(col("held").isNull() | (delivery_order > col("held")))
            .withColumn("replaces", col("held").dropFields("arrived_at"))
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert the timed sets in `files`. A newer set fully replaces the stored version."""
        with (
            cached(_extract_sets_and_errors(files)) as batch,
            cached(
                self._winners(batch.filter("reason IS NULL")), eager=False
            ) as upserts,
            self.commit("merge") as commit,
        ):
            readings = unnest(
                upserts, "values", "reading_pos", "reading_value"
            ).selectExpr(
                *SET_KEY,
                "period_end",
                *SET_POSITION_COLUMNS,
                "reading_pos",
                "reading_value",
                "statuses[reading_pos] AS status_ref",
            )
            commit.write(
                readings=readings,
                set_aside=select_rejected_rows(batch, *SET_POSITION_COLUMNS),
            )
            commit.write(sets=upserts.select(*SET_KEY, *SET_ORDER, "replaces"))

    def compact(self) -> None:
        """Rewrite the table without superseded sets, leaving none to filter out at read time."""
        index = self._current(self._index()).drop("replaces")
        with self.commit("compaction") as commit:
            commit.replace(readings=self.readings(), sets=index)


def find_restatements(files: DataFrame) -> DataFrame:
    """Find readings whose value differs between the first and latest delivery of their set."""
    version = struct("file_id", "values")
    delivery_order = struct(*SET_ORDER)
    return (
        parse_interval_sets(files, values=VALUES)
        .filter(IS_TIMED)
        .groupBy(*SET_KEY)
        .agg(
            min_by(version, delivery_order).alias("old"),
            max_by(version, delivery_order).alias("new"),
        )
        .selectExpr(
            "*",
            "posexplode(zip_with(old.values, new.values,"
            " (old_value, new_value) -> named_struct('old', old_value, 'new', new_value)))"
            " AS (reading_pos, pair)",
        )
        .filter("NOT pair.old <=> pair.new")
        .select(
            CHANNEL_ID,
            *as_timestamp_columns("period_start"),
            "reading_pos",
            col("pair.old").alias("old_value"),
            col("pair.new").alias("new_value"),
            col("old.file_id").alias("old_file_id"),
            col("new.file_id").alias("new_file_id"),
        )
    )
