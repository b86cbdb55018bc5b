"""Catalog tables persisted across batches: each book's latest version and its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from tagmill.functions.casts import to_number
from tagmill.operators.lateral import unnest
from tagmill.operators.ranking import latest
from tagmill.operators.timeline import Timeline, min_after, sum_before
from tagmill.plans.catalog.books import (
    BOOK_ORDER,
    HAS_ID,
    book_fields,
    extract_book_records,
)
from tagmill.plans.landing import select_rejected_rows
from tagmill.sinks.scratch import cached
from tagmill.sinks.store import Store
from tagmill.sources.deliveries import DELIVERY_ORDER, delivery_blocks
from tagmill.sources.documents import error_reason
from tagmill.sources.feeds import CATALOG

_TRACKED_COLUMNS = ("author", "title", "genre", "price")
_TRACKED_SCHEMA = "author string, title string, genre string, price double"
_VERSION_SCHEMA = (
    f"book_id string, version_no int, {_TRACKED_SCHEMA},"
    " valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _extract_records_and_errors(files: DataFrame) -> DataFrame:
    """Return one row per book record, plus one per file with no records.

    Invalid files and books without an id have a non-null `reason`.
    """
    parsed = CATALOG.parse(
        files, books=CATALOG.each_record(**book_fields(*_TRACKED_COLUMNS))
    )
    parsed = parsed.select(*DELIVERY_ORDER, error_reason().alias("reason"), "books")
    is_missing_id = expr("book_pos IS NOT NULL AND coalesce(book_id, '') = ''")
    return unnest(parsed, "books", "book_pos", outer=True).withColumns(
        {
            "reason": when(is_missing_id, "no_id: the book has no id").otherwise(
                col("reason")
            ),
            "price": to_number(col("price")),
        }
    )


def _merged(books: DataFrame) -> DataFrame:
    """Deduplicate by book id, keeping the latest row and the earliest `first_arrived_at`."""
    return (
        books.groupBy("book_id")
        .agg(
            max_by(struct(*_TRACKED_COLUMNS, *BOOK_ORDER), struct(*BOOK_ORDER)).alias(
                "book"
            ),
            F.min("first_arrived_at").alias("first_arrived_at"),
        )
        .select("book_id", "book.*", "first_arrived_at")
    )


class LatestBooks(Store):
    """Stores the latest record per book id. Merges are idempotent and order-independent.

    Each batch appends one row per id without reading the table. Rows are deduplicated on read.
    """

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return _merged(df) if table == "books" else df.distinct()

    def books(self) -> DataFrame:
        """Return the latest row per book, with its source delivery and first arrival time."""
        return self.current(
            "books",
            f"book_id string, {_TRACKED_SCHEMA}, arrived_at timestamp_ntz, file_id bigint,"
            " book_pos int, first_arrived_at timestamp_ntz",
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected rows from all batches: invalid files and books without an id."""
        return self.current("set_aside", "file_id bigint, book_pos int, reason string")

    def merge(self, files: DataFrame) -> None:
        """Upsert books by id, keeping the stored record if it is newer."""
        with cached(_extract_records_and_errors(files)) as records, self.commit(
            "merge"
        ) as commit:
            batch = records.filter(HAS_ID).withColumn(
                "first_arrived_at", col("arrived_at")
            )
            commit.write(
                books=_merged(batch),
                set_aside=select_rejected_rows(records, "file_id", "book_pos"),
            )


def _apply_scd2_changes(open_versions: DataFrame, records: DataFrame) -> DataFrame:
    """Return `open_versions`, closed where superseded, plus the new versions from `records`."""
    seed_rows = open_versions.withColumnRenamed("valid_from", "arrived_at").drop(
        "valid_to"
    )
    timeline = Timeline(["book_id"], BOOK_ORDER, delivery_blocks()).fitted_to(records)
    tracked_values = struct(*_TRACKED_COLUMNS)
    # Seed rows have a null file_id, so they sort before records with the same arrival time.
    combined = seed_rows.unionByName(records, allowMissingColumns=True)
    version_starts = timeline.with_previous(
        combined, "previous", tracked_values
    ).filter(~tracked_values.eqNullSafe(col("previous")))
    version_increment = coalesce("version_no", lit(1))
    versions = timeline.with_running(
        version_starts.drop("previous"),
        earlier=sum_before(version_increment),
        valid_to=min_after(col("arrived_at")),
    )
    version_no = (coalesce("earlier", lit(0)) + version_increment).cast("int")
    return versions.withColumns(
        {"version_no": version_no, "valid_from": col("arrived_at")}
    )


class BookHistory(Store):
    """SCD Type 2 history: every version of each book, with its validity period.

    Each batch appends only the versions it opens or closes. A closed row supersedes the open row
    for the same version.
    """

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return latest(df, ["book_id", "version_no"], ["valid_to"])

    def versions(self) -> DataFrame:
        """Return all versions. Each book's current version is open, with a null `valid_to`."""
        return self.current("versions", _VERSION_SCHEMA)

    def _last_delivery_with(self, files: DataFrame) -> DataFrame:
        """Return the delivery high-water mark after including `files`.

        Raises ValueError if any file is at or before the current high-water mark.
        """
        delivery = struct(*DELIVERY_ORDER).alias("delivery")
        incoming = files.select(delivery)
        stored = self.appended("last_delivery", incoming.schema)
        if (
            self.last_commit()[0]
            and not incoming.filter(col("delivery") <= stored.scalar()).isEmpty()
        ):
            raise ValueError(
                "the history already reaches past some of these files; rebuild it"
            )
        return stored.unionByName(incoming).agg(F.max("delivery").alias("delivery"))

    def extend(self, files: DataFrame) -> None:
        """Apply newer deliveries, opening a version whenever a book's tracked values change.

        Only the open versions of the books in `files` are reprocessed.
        """
        last_delivery = self._last_delivery_with(files)
        stored = self.appended("versions", _VERSION_SCHEMA)
        records = extract_book_records(files, *_TRACKED_COLUMNS).filter(HAS_ID)
        records = records.withColumn("price", to_number(col("price")))
        with cached(records), self.commit("extend") as commit:
            affected_ids = records.select("book_id").distinct()
            existing = self.condense(
                "versions", stored.join(affected_ids, "book_id", "left_semi")
            )
            versions = _apply_scd2_changes(existing.filter("valid_to IS NULL"), records)
            # Only incoming records have a file_id, so this skips stored versions that remain open.
            changed = versions.filter("file_id IS NOT NULL OR valid_to IS NOT NULL")
            commit.write(versions=changed.select(stored.columns))
            commit.replace(last_delivery=last_delivery)
