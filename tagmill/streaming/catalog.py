"""Appends books from a catalog stream, deduplicating resent documents by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2
from pyspark.sql.streaming import StreamingQuery

from tagmill.operators.lateral import unnest
from tagmill.plans.catalog.books import book_fields
from tagmill.plans.landing import select_rejected_files, with_rejection_reason
from tagmill.sinks.scratch import cached
from tagmill.sinks.store import Commit, Store
from tagmill.sources.feeds import CATALOG
from tagmill.streaming.follow import start_stream, deduplicate_within_batches


class DistinctCatalogs(Store):
    """Stores the books of all distinct documents. Content hashes are kept in streaming state."""

    def books(self) -> DataFrame:
        """Return one row per distinct document and book record, with the `file_id` of one copy."""
        return self.appended(
            "books",
            "content_hash string, book_pos int, book_id string, title string, file_id bigint",
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected files with their rejection reason and XML text."""
        return self.appended(
            "set_aside",
            "file_id bigint, file_path string, reason string, xml_text string",
        )

    @staticmethod
    def _append(files_df: DataFrame, commit: Commit) -> None:
        with cached(files_df):
            documents_df = files_df.select("content_hash", "file_id", "books")
            commit.write(
                books=unnest(documents_df, "books", CATALOG.position),
                set_aside=select_rejected_files(files_df),
            )

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over catalog files; see `start_stream`."""
        hashed_df = files_df.withColumn("content_hash", sha2("xml_text", 256))
        parsed_df = CATALOG.parse(
            hashed_df, books=CATALOG.each_record(**book_fields("title"))
        )
        # Every invalid file must be quarantined, so only valid files are deduplicated by content.
        dedup_key = expr("IF(reason IS NULL, content_hash, string(file_id))")
        validated_df = with_rejection_reason(parsed_df).withColumn(
            "identity", dedup_key
        )
        deduplicated_df = deduplicate_within_batches(
            validated_df, "identity"
        ).dropDuplicates(["identity"])
        return start_stream(deduplicated_df, self, self._append, trigger_interval)
