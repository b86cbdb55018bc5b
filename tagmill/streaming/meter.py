"""Streaming meter jobs: staging, corrected usage totals and sender sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tagmill.functions.arrays import array_sum
from tagmill.functions.casts import wall_time
from tagmill.functions.clock import floor_to, epoch_seconds_to_date, to_epoch_seconds
from tagmill.operators.lateral import unnest
from tagmill.operators.ranking import latest
from tagmill.plans.landing import select_rejected_files, with_rejection_reason
from tagmill.plans.meter.measures import (
    MEASURE_COLUMNS,
    STAGED_FIELDS,
    stage_measures,
    staging_cast_error,
)
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    IMPORT_SUFFIX,
    IS_REGISTER,
    IS_TIMED,
    SET_KEY,
    SET_ORDER,
    VALUES,
    parse_interval_sets,
)
from tagmill.sinks.scratch import cached
from tagmill.sinks.store import Commit, Store
from tagmill.sources.feeds import METER
from tagmill.streaming.follow import start_stream, start_aggregate_stream


class MeterStage(Store):
    """Appends to the meter load's staging table as files arrive."""

    def measures(self) -> DataFrame:
        """Return the staged measures with their source `file_id`."""
        return self.appended(
            "stage",
            f"file_id bigint, ch_timezone string, {CHANNEL_ID} string, the_measure double,"
            " mon_start timestamp_ntz, mon_end timestamp_ntz",
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected files with their rejection reason and XML text."""
        return self.appended(
            "quarantine",
            "file_id bigint, file_path string, reason string, xml_text string",
        )

    @staticmethod
    def _stage(files_df: DataFrame, commit: Commit) -> None:
        parsed_df = METER.parse(files_df, channels=METER.each_record(**STAGED_FIELDS))
        cast_error = staging_cast_error(col("channels"), skip_repeats=True)
        with cached(
            with_rejection_reason(parsed_df, cast_error), eager=False
        ) as validated_df:
            accepted_df = validated_df.filter("reason IS NULL").select(
                "file_id", "channels"
            )
            sets_df = unnest(
                unnest(accepted_df, "channels", "channel_pos"), "sets", "set_pos"
            )
            commit.write(
                stage=stage_measures(sets_df).select("file_id", *MEASURE_COLUMNS)
            )
            commit.write(quarantine=select_rejected_files(validated_df))

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over meter files; see `start_stream`."""
        return start_stream(files_df, self, self._stage, trigger_interval)


class CorrectedUsage(Store):
    """Stores daily energy usage per time zone label, with corrections superseding earlier sets.

    Each batch appends one summary per interval set, then recomputes the totals for the UTC days on
    which those sets start. This avoids the floating-point error of subtracting superseded values.
    Compaction drops superseded sets and clusters the summary files by day.
    """

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return latest(df, SET_KEY, SET_ORDER).orderBy("utc_day", *SET_KEY)

    def _subtotals(self) -> DataFrame:
        return self.appended(
            "subtotals",
            "utc_day date, ch_timezone string, period_day date,"
            " set_count bigint, reading_count bigint, usage_kwh double",
        )

    def totals(self) -> DataFrame:
        """Return the totals per time zone label and local date of the period start."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("set_count", "reading_count", "usage_kwh")
        ]
        return self._subtotals().groupBy("ch_timezone", "period_day").agg(*sum_exprs)

    def _correct(self, files_df: DataFrame, commit: Commit) -> None:
        timed_sets_df = parse_interval_sets(files_df, values=VALUES).filter(IS_TIMED)
        summaries_df = timed_sets_df.select(
            epoch_seconds_to_date(col("period_start")).alias("utc_day"),
            *SET_KEY,
            *SET_ORDER,
            "ch_timezone",
            wall_time(col("period.start_time")).cast("date").alias("period_day"),
            expr(
                f"endswith({CHANNEL_ID}, '{IMPORT_SUFFIX}') AND NOT {IS_REGISTER} AS is_usage"
            ),
            "reading_count",
            array_sum(col("values")).alias("usage_kwh"),
        )
        # Sort by day so that later batches can skip the row groups of unaffected days.
        commit.write(sets=summaries_df.sortWithinPartitions("utc_day"))
        batch_sets_df = commit.read("sets")
        is_affected_day = col("utc_day").isin(
            batch_sets_df.agg(collect_set("utc_day")).first()[0]
        )

        affected_sets_df = (
            self.appended("sets", summaries_df.schema)
            .unionByName(batch_sets_df)
            .filter(is_affected_day)
        )
        recomputed_df = (
            latest(affected_sets_df, SET_KEY, SET_ORDER)
            .filter("is_usage")
            .groupBy("utc_day", "ch_timezone", "period_day")
            .agg(
                count("*").alias("set_count"),
                F.sum("reading_count").alias("reading_count"),
                F.sum("usage_kwh").alias("usage_kwh"),
            )
        )
        commit.replace(
            subtotals=self._subtotals()
            .filter(~is_affected_day)
            .unionByName(recomputed_df)
        )

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over meter files; see `start_stream`."""
        return start_stream(files_df, self, self._correct, trigger_interval)


class SenderSessions(Store):
    """Groups each sender's deliveries into sessions, separated by inactivity longer than `gap`.

    Streaming state holds one aggregate per sender and time bucket of length `gap`, so state size
    does not depend on a sender's file volume. Files in the same bucket always belong to the same
    session. Each batch writes the buckets it updated, and they are merged into sessions on read.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(hours=36)
    ) -> None:
        super().__init__(spark, location)
        self.gap = gap

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return latest(df, ["sender_id", "slice"], ["files"])

    def sessions(self) -> DataFrame:
        """Return all sessions, including those still open."""
        buckets_df = self.current(
            "slices",
            "sender_id bigint, slice bigint, first timestamp_ntz, last timestamp_ntz,"
            " files bigint, channels bigint",
        )
        sender_window = Window.partitionBy("sender_id").orderBy("first")
        idle_time = col("first") - lag("last").over(sender_window)
        sessions_df = (
            buckets_df.withColumn("is_break", idle_time > lit(self.gap))
            .withColumn("session_no", count_if("is_break").over(sender_window))
            .groupBy("sender_id", "session_no")
            .agg(
                F.min("first").alias("session_start"),
                F.max("last").alias("last_arrived_at"),
                F.sum("files").alias("file_count"),
                F.sum("channels").alias("channel_count"),
            )
        )
        return sessions_df.drop("session_no")

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over meter files; see `start_stream`.

        Invalid files also count as sender activity.
        """
        parsed_df = METER.parse(
            files_df.filter("sender_id IS NOT NULL"), records=METER.record_count()
        )
        time_bucket = floor_to(
            to_epoch_seconds(col("arrived_at")), int(self.gap.total_seconds())
        )
        buckets_df = parsed_df.groupBy("sender_id", time_bucket.alias("slice")).agg(
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
            count("*").alias("files"),
            F.sum(zeroifnull("records")).alias("channels"),
        )
        return start_aggregate_stream(buckets_df, self, "slices", trigger_interval)
