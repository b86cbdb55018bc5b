"""Queries over the meter feed and its landed raw layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tagmill.plans.meter import (
    audit,
    continuity,
    corrections,
    estimates,
    landed,
    layers,
    load,
    measures,
    models,
    usage,
)
from tagmill.plans.meter.sets import SET_POSITION_COLUMNS
from tagmill.queries.defaults import (
    BATCHES,
    HOLDOUT_START,
    DateRange,
    scratch_table_name,
    scratch_run,
)
from tagmill.sinks.scratch import scratch_path
from tagmill.sinks.tables import STAGE_SUFFIX, Run, publish_table
from tagmill.sources.deliveries import arrived
from tagmill.sources.feeds import METER


def _read_landed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_landed(spark, f"{data_dir}/landed_channels.parquet")


def meter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meter files through raw, flat and staging tables, and return the measures."""
    return load.load_meters(
        spark, METER.location(data_dir), scratch_table_name(spark, "meters")
    ).rows


def meter_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after its flat table, resume it twice, and summarise the staged rows per file."""
    source = METER.location(data_dir)
    base = scratch_table_name(spark, "meters")
    run_time = datetime.now()
    load.write_flat_layer(Run.stamped(spark, base, run_time), source)
    load.load_meters(spark, source, base, run_time, resume=True)
    load_result = load.load_meters(spark, source, base, run_time, resume=True)
    return (
        load_result.run.read(STAGE_SUFFIX)
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("the_measure").alias("measure_sum"),
            F.min("the_measure").alias("measure_min"),
            F.max("the_measure").alias("measure_max"),
        )
    )


def meter_channel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat layer and return its header columns and subtree sizes."""
    flat_df = load.load_channel_table(
        METER.read(spark, data_dir), scratch_run(spark, "meters")
    )
    sizes_df = layers.summarize_subtrees(flat_df).drop("file_path")
    return sizes_df.select(
        *SET_POSITION_COLUMNS, *sizes_df.drop(*SET_POSITION_COLUMNS).columns
    )


def meter_reading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write linked tables of channels, sets and readings, and return the readings."""
    return load.load_linked_tables(
        METER.read(spark, data_dir), scratch_run(spark, "meters")
    )


def meter_stage_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the channels landed by interrupted runs and return the measures."""
    run = scratch_run(spark, "landed")
    return landed.stage_landed(
        _read_landed_channels(spark, data_dir), run, with_subtrees=False
    ).rows


def landed_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed channels as the SQL view `landed_trees` and extract nested values."""
    return landed.extract_nested_paths(
        landed.register_raw_view(_read_landed_channels(spark, data_dir), "landed_trees")
    )


def landed_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each landed set into one row per member."""
    return landed.explode_set_members(_read_landed_channels(spark, data_dir))


def meter_low_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual measurements below the staging threshold."""
    return measures.select_low_values(METER.read(spark, data_dir))


def reading_attribute_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each reading into one row per attribute."""
    return usage.unpivot_reading_attributes(METER.read(spark, data_dir))


def channel_time_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each channel's dates as both local wall-clock times and absolute timestamps."""
    return audit.parse_channel_times(METER.read(spark, data_dir))


def meter_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets that are inconsistent internally or with their channel."""
    return audit.audit_sets(METER.read(spark, data_dir))


def meter_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the readings kept and dropped by the staging filter for each file."""
    return audit.reconcile_readings(METER.read(spark, data_dir))


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invalid files, resent files and delivery delays per sender."""
    return audit.score_senders(METER.read(spark, data_dir))


def meter_corrections_merge(
    spark: SparkSession, data_dir: str, batches: Sequence[DateRange] = BATCHES
) -> DataFrame:
    """Merge each batch of deliveries into a readings table and return the totals per set."""
    files = METER.read(spark, data_dir)
    readings_table = corrections.CorrectedReadings(
        spark, scratch_path(spark, "readings")
    )
    for date_range in batches:
        readings_table.merge(arrived(files, *date_range))
    return readings_table.set_totals()


def meter_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that were changed by corrections."""
    return corrections.find_restatements(METER.read(spark, data_dir))


def meter_interval_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current readings as an interval time series."""
    return usage.interval_series(METER.read(spark, data_dir))


def meter_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, coverage and peak demand per channel and day."""
    return usage.daily_usage(METER.read(spark, data_dir))


def meter_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly load curve for each time zone."""
    return usage.hourly_load(METER.read(spark, data_dir))


def meter_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak hour and the top ten channels by usage in that hour."""
    return usage.peak_shares(METER.read(spark, data_dir))


def service_point_net_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported, exported and net energy per service point and day."""
    return usage.net_usage(METER.read(spark, data_dir))


def meter_usage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a channel's usage is far above or below its baseline."""
    return usage.find_usage_outliers(METER.read(spark, data_dir))


def meter_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps and overlaps in each channel's delivered time ranges."""
    return continuity.find_coverage_gaps(METER.read(spark, data_dir))


def meter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing reading values."""
    return continuity.interpolate_gaps(METER.read(spark, data_dir))


def meter_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of 18 hours or more in which a meter reports the same value."""
    return continuity.find_stuck_runs(METER.read(spark, data_dir))


def meter_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each register's deltas against the interval readings."""
    return continuity.reconcile_registers(METER.read(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the reading values per day."""
    return estimates.estimate_reading_quantiles(METER.read(spark, data_dir))


def approx_active_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and weekly active channel counts."""
    sketch_table = scratch_table_name(spark, "channel_sketches")
    publish_table(
        sketch_table,
        estimates.build_daily_channel_sketches(METER.read(spark, data_dir)),
    )
    return estimates.estimate_active_channels(spark.table(sketch_table))


def meter_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the meters into four groups by daily load profile."""
    return models.cluster_load_profiles(METER.read(spark, data_dir))


def meter_usage_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual usage per channel for the week starting on `first_day`."""
    return models.forecast_usage(METER.read(spark, data_dir), first_day)
