"""Loads catalog files into a raw table of full book records and a flat table of their main fields."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    get,
    size,
    to_json,
    transform,
    when,
)

from tagmill.functions.fields import TEXT, attribute, each_child
from tagmill.operators.lateral import unnest
from tagmill.operators.project import Projection, cast_texts, text_fields
from tagmill.operators.records import read_trees, stored_columns
from tagmill.plans.catalog.books import extract_book_records
from tagmill.plans.landing import Landing, LoadResult
from tagmill.session import setting
from tagmill.sinks.scratch import materialize
from tagmill.sinks.tables import FLAT_SUFFIX, RAW_SUFFIX, Run
from tagmill.sources.builtin import TEXT_FRAGMENTS_SCHEMA, own_text, read_elements
from tagmill.sources.documents import FILE_KEY, error_reason, open_files
from tagmill.sources.feeds import CATALOG
from tagmill.sources.folder import read_folder

PREVIEW_SIZE = 12
FLAT_CHILDREN = ("author", "title", "genre")

_BOOK_COLUMN = CATALOG.raw_column


def _scalar_or_json_array(texts: Column) -> Column:
    """Return the text of a single child, or a JSON array of text values if the child repeats."""
    return when(size(texts) > 1, to_json(texts)).otherwise(get(texts, 0))


def flatten_books(raw: DataFrame, children: Sequence[str] = FLAT_CHILDREN) -> DataFrame:
    """Extract the id and `children` of each book in a raw table, keeping its file and position."""
    child_fields = {name: each_child(name, TEXT) for name in children}
    return (
        read_trees(raw, _BOOK_COLUMN, book_id=attribute("id"), **child_fields)
        .withColumns({name: _scalar_or_json_array(col(name)) for name in children})
        .drop(*stored_columns(_BOOK_COLUMN))
    )


def load_catalog(
    spark: SparkSession,
    source: DataFrame | str,
    base: str,
    run_time: datetime | None = None,
) -> LoadResult:
    """Write a run's raw, flat and rejected tables, overwriting any with the same run time.

    `source` is a delivery table, a folder or a file. The result has the columns `book_id`, `author`,
    `title` and `genre`, read from the flat table.
    """
    run = Run.stamped(spark, base, run_time)
    raw = Landing(CATALOG, open_files(spark, source)).write(run)
    run.write({FLAT_SUFFIX: flatten_books(raw)})
    return LoadResult(
        run, run.read(FLAT_SUFFIX).select("book_id", *FLAT_CHILDREN), PREVIEW_SIZE
    )


def load_descriptions(
    spark: SparkSession,
    folder: str,
    pattern: str,
    base: str = "descriptions",
    run_time: datetime | None = None,
) -> LoadResult:
    """Land a folder's matching catalog files in a raw table, and return `author` and `description`.

    The result is not persisted. It is read from the raw table, so that table is retained.
    """
    run = Run.stamped(spark, base, run_time)
    raw = Landing(CATALOG, read_folder(spark, folder, pattern)).write(run)
    children = ["author", "description"]
    return LoadResult(run, flatten_books(raw, children).select(children), PREVIEW_SIZE)


def scan_books(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read `file_name` and the flat book columns from catalog files with Spark's built-in XML reader.

    Only direct children of the root are read as books, and names are case-sensitive. A file that is
    malformed or truncated, even between two books, fails the job.
    """
    child_schema = ", ".join(
        f"{name}: array<struct<{TEXT_FRAGMENTS_SCHEMA}>>" for name in FLAT_CHILDREN
    )
    schema = f"{CATALOG.record} array<struct<`@id`: string, {child_schema}>>"
    catalogs = read_elements(spark, paths, CATALOG.root, schema)
    books = catalogs.select("file_name", explode("catalog.book").alias("book"))
    text_cols = [
        _scalar_or_json_array(transform(f"book.{name}", own_text))
        for name in FLAT_CHILDREN
    ]
    flat = books.select("file_name", "book.`@id`", *text_cols)
    # The reader checks this setting at execution time, so materialize the scan inside the block.
    with setting(spark, "spark.sql.caseSensitive", "true"):
        return materialize(
            flat.toDF("file_name", "book_id", *FLAT_CHILDREN), "scanned-books"
        )


def project_books(
    files: DataFrame, projections: Sequence[Projection], strict: bool = False
) -> DataFrame:
    """Return typed columns for each book record, keyed by `file_id` and `book_pos`; see `project`."""
    fields = text_fields(projections)
    text_records = CATALOG.records(files, **fields).select(
        "file_id", CATALOG.position, *fields
    )
    return cast_texts(text_records, projections, strict)


def preview_books(files: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return a deterministic preview of the first books, ordered by id, file and position."""
    return (
        extract_book_records(files, "title", "genre")
        .drop("arrived_at")
        .orderBy(asc_nulls_last("book_id"), "file_id", "book_pos")
        .limit(limit)
    )


def load_atomic_batches(files: DataFrame, table: str) -> DataFrame:
    """Load each sender's daily batch of files atomically, and return a summary per batch.

    Books from batches with no invalid files overwrite `table`. Files from the other batches are
    recorded in `<table>_stopped`, where invalid ones have `is_bad` set and a `reason`.
    """
    spark = files.sparkSession
    child_fields = {name: each_child(name, TEXT) for name in FLAT_CHILDREN}
    parsed = CATALOG.parse(
        files, books=CATALOG.each_record(book_id=attribute("id"), **child_fields)
    )
    # A struct join key makes joins null-safe when the sender is null.
    batch_key = expr(
        "struct(sender_id, CAST(arrived_at AS date) AS arrival_day) AS batch"
    )
    validated = materialize(
        parsed.select(batch_key, *FILE_KEY, error_reason().alias("reason"), "books"),
        "batch-files",
    )
    counts = validated.groupBy("batch").agg(
        count("*").alias("file_count"), count("reason").alias("bad_files")
    )
    batches = materialize(
        counts.withColumn("published", col("bad_files") == 0), "batches"
    )

    rejected_batches = batches.filter("NOT published").select("batch")
    books = unnest(
        validated.join(rejected_batches, "batch", "left_anti"),
        "books",
        CATALOG.position,
    ).select(
        "batch.*",
        "file_id",
        CATALOG.position,
        "book_id",
        *[_scalar_or_json_array(col(name)).alias(name) for name in FLAT_CHILDREN],
    )
    rejected_files = validated.join(rejected_batches, "batch", "left_semi").selectExpr(
        "batch.*", *FILE_KEY, "reason IS NOT NULL AS is_bad", "reason"
    )
    Run(spark, table).write({RAW_SUFFIX: books, "_stopped": rejected_files})

    loaded_counts = (
        spark.table(table)
        .groupBy(expr("struct(sender_id, arrival_day) AS batch"))
        .count()
    )
    return batches.join(loaded_counts, "batch", "left").selectExpr(
        "batch.*",
        "file_count",
        "bad_files",
        "published",
        "coalesce(count, 0) AS loaded_books",
    )
