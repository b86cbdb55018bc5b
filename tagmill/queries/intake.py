"""Queries that span all three feeds."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tagmill.plans.catalog.load import load_catalog
from tagmill.plans.intake import profiles, validation
from tagmill.plans.inventory import build_inventory
from tagmill.plans.meter.load import load_meters, write_flat_layer
from tagmill.plans.portfolio.load import load_portfolios
from tagmill.queries.defaults import SPLIT_DATE, scratch_table_name
from tagmill.session import run_concurrently
from tagmill.sinks.scratch import scratch_path
from tagmill.sinks.tables import Run, attach_tables
from tagmill.sources.deliveries import arrived
from tagmill.sources.feeds import CATALOG, METER, PORTFOLIO, Feed, read_feeds

FIRST_RUN_TIME = datetime(2024, 11, 4, 6, 5, 9)
SECOND_RUN_TIME = datetime(2025, 1, 2, 18)


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files and return the validation result for every file."""
    return validation.validate(
        read_feeds(spark, data_dir), scratch_table_name(spark, "quarantine")
    )


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that would fail a type cast during a load."""
    return validation.find_cast_failures(
        METER.read(spark, data_dir), PORTFOLIO.read(spark, data_dir)
    )


def damaged_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete records from malformed files, then save and return them."""
    return validation.salvage_records(
        read_feeds(spark, data_dir), scratch_table_name(spark, "salvaged")
    )


def unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered fields that are not in the declared schemas."""
    return profiles.find_undeclared_paths(read_feeds(spark, data_dir))


def schema_drift(
    spark: SparkSession, data_dir: str, since: date = SPLIT_DATE
) -> DataFrame:
    """Return the XML paths that senders started or stopped sending as of `since`."""
    return profiles.detect_schema_drift(read_feeds(spark, data_dir), since)


def approx_path_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values for each XML path."""
    return profiles.estimate_path_cardinalities(read_feeds(spark, data_dir))


def _attach_in_new_session(
    spark: SparkSession, location: str
) -> tuple[SparkSession, list[Run]]:
    """Return a new session that uses a new database at `location`, and the runs stored there."""
    session = spark.newSession()
    database = f"stored_{uuid.uuid4().hex}"
    runs = attach_tables(session, database, location)
    session.catalog.setCurrentDatabase(database)
    return session, runs


def stored_run_inventory(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Load each feed twice into one location and return the inventory seen by a new session.

    The second meter run stops after writing its flat table. A new session resumes it, and
    overwrites the first catalog run with a full load of all files.
    """
    location = scratch_path(spark, "stored-runs")

    def load_flat_only(
        session: SparkSession, files: DataFrame, base: str, run_time: datetime
    ) -> None:
        write_flat_layer(Run.stamped(session, base, run_time), files)

    def build_job(
        feed: Feed, base: str, load_fn: Callable, run_time: datetime, **date_range: date
    ) -> Callable:
        session, _ = _attach_in_new_session(spark, location)
        return lambda: load_fn(
            session, arrived(feed.read(session, data_dir), **date_range), base, run_time
        )

    # The runs share no tables, so they can run concurrently without waiting for straggler tasks.
    jobs = [
        build_job(METER, "meter_in", load_meters, FIRST_RUN_TIME, before=split),
        build_job(METER, "meter_in", load_flat_only, SECOND_RUN_TIME, since=split),
        build_job(CATALOG, "books", load_catalog, FIRST_RUN_TIME, before=split),
        build_job(CATALOG, "books", load_catalog, SECOND_RUN_TIME, since=split),
        build_job(PORTFOLIO, "stocks", load_portfolios, FIRST_RUN_TIME, before=split),
        build_job(PORTFOLIO, "stocks", load_portfolios, SECOND_RUN_TIME, since=split),
    ]
    run_concurrently(spark, jobs)

    resume_session, _ = _attach_in_new_session(spark, location)
    meter_files = arrived(METER.read(resume_session, data_dir), since=split)
    load_meters(resume_session, meter_files, "meter_in", SECOND_RUN_TIME, resume=True)
    load_catalog(resume_session, CATALOG.location(data_dir), "books", FIRST_RUN_TIME)
    return build_inventory(*_attach_in_new_session(spark, location))
