"""Queries over the catalog feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tagmill.operators.project import Projection
from tagmill.plans.catalog import genres, links, load, reports
from tagmill.plans.catalog.merge import BookHistory, LatestBooks
from tagmill.queries.defaults import (
    BATCHES,
    HOLDOUT_START,
    SPLIT_DATE,
    DateRange,
    scratch_table_name,
)
from tagmill.sinks.scratch import scratch_path
from tagmill.sinks.tables import FLAT_SUFFIX, RAW_SUFFIX
from tagmill.sources.deliveries import arrived
from tagmill.sources.feeds import CATALOG

BOOK_COLUMNS = (
    Projection("book_id", ["@id"]),
    Projection("title", ["title"]),
    Projection("shelf_code", ["shelf_code"]),
    Projection("author", ["author"]),
    Projection("second_author", ["author", 1]),
    Projection("price", ["price"], "double"),
    Projection("currency", ["price", "@currency"]),
    Projection("publish_date", ["publish_date"], "date"),
    Projection("first_tag", ["tags", "tag"]),
    Projection("edition", ["edition"]),
)
# Run times and the arrival date range each run loads. The last is a rerun of the previous one.
RUNS: tuple[tuple[datetime, DateRange], ...] = (
    (datetime(2024, 11, 4, 6, 5, 9), (None, SPLIT_DATE)),
    (datetime(2024, 11, 25, 18), (None, None)),
    (datetime(2024, 11, 25, 18), (SPLIT_DATE, None)),
)


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid catalog files, and return the flat table of books."""
    return load.load_catalog(
        spark, CATALOG.location(data_dir), scratch_table_name(spark, "books")
    ).rows


def run_stamped_loads(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[datetime, DateRange]] = RUNS,
) -> DataFrame:
    """Run a series of loads, and count the rows per file in the resulting raw and flat tables."""
    files = CATALOG.read(spark, data_dir)
    base = scratch_table_name(spark, "books")
    results = [
        load.load_catalog(spark, arrived(files, *date_range), base, run_time)
        for run_time, date_range in runs
    ]
    tables = sorted(
        {
            result.run.table(layer)
            for result in results
            for layer in (RAW_SUFFIX, FLAT_SUFFIX)
        }
    )
    table_dfs = [
        spark.table(table).select(
            lit(table.partition(".")[2]).alias("table_name"), "file_id"
        )
        for table in tables
    ]
    files_by_table = reduce(DataFrame.union, table_dfs).groupBy("table_name", "file_id")
    return files_by_table.agg(count("*").alias("row_count"))


def strict_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each sender's daily batch atomically, and report which batches were published."""
    return load.load_atomic_batches(
        CATALOG.read(spark, data_dir), scratch_table_name(spark, "books")
    )


def catalog_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every book to typed columns, with nulls for values that fail to cast."""
    return load.project_books(CATALOG.read(spark, data_dir), BOOK_COLUMNS)


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve books ordered by id."""
    return load.preview_books(CATALOG.read(spark, data_dir))


def catalog_upsert(
    spark: SparkSession, data_dir: str, batches: Sequence[DateRange] = BATCHES
) -> DataFrame:
    """Upsert the deliveries batch by batch, and return the latest version of each book."""
    files = CATALOG.read(spark, data_dir)
    table = LatestBooks(spark, scratch_path(spark, "books"))
    for date_range in batches:
        table.merge(arrived(files, *date_range))
    return table.books().drop("arrived_at", "book_pos")


def catalog_history(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Build the history up to `split`, extend it with the later deliveries, and return it."""
    files = CATALOG.read(spark, data_dir)
    history = BookHistory(spark, scratch_path(spark, "books"))
    history.extend(arrived(files, before=split))
    history.extend(arrived(files, since=split))
    return history.versions()


def catalog_run_diff(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return the books that differ between the deliveries before `split` and the later ones."""
    files = CATALOG.read(spark, data_dir)
    return reports.diff_loads(arrived(files, before=split), arrived(files, since=split))


def catalog_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and prices of the current books by genre and year, with subtotals."""
    return reports.genre_rollup(CATALOG.read(spark, data_dir))


def catalog_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most published authors in each genre."""
    return reports.top_authors(CATALOG.read(spark, data_dir))


def catalog_series_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book in a series with its predecessor and the first book of the series."""
    return links.build_series_chains(CATALOG.read(spark, data_dir))


def catalog_same_book_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same book."""
    return links.group_duplicate_books(CATALOG.read(spark, data_dir))


def catalog_genre_fill(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Predict genres for books that are missing one or arrived on or after `split`."""
    return genres.impute_genres(CATALOG.read(spark, data_dir), split)
