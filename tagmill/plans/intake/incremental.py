"""Incremental folder ingestion that processes each file once and deduplicates by content hash."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2

from tagmill.functions.fields import NAME, TREE, each_child
from tagmill.operators.lateral import unnest
from tagmill.operators.records import store_trees
from tagmill.plans.landing import with_rejection_reason
from tagmill.sinks.scratch import materialize
from tagmill.sinks.store import Store
from tagmill.sinks.tables import disable_variant_shredding
from tagmill.sources.deliveries import arrived
from tagmill.sources.documents import parse_files
from tagmill.sources.folder import (
    ALL_FILES_PATTERN,
    list_files,
    materialize_listing,
    with_content,
)

_LEDGER_SCHEMA = (
    "file_path string, run_no int, outcome string, duplicate_of string, reason string,"
    " digest string"
)
_RAW_SCHEMA = (
    "file_path string, root_name string, element_pos int, element variant, element_name string,"
    " element_json string"
)


class IncrementalLoad(Store):
    """A raw table and a ledger of processed files. Each run appends to both atomically."""

    def ledger(self) -> DataFrame:
        """Return each processed file's run and `outcome`: `loaded`, `duplicate` or `rejected`."""
        return self.appended("ledger", _LEDGER_SCHEMA)

    def raw(self) -> DataFrame:
        """Return one stored tree per child of each loaded file's root element."""
        return self.appended("raw", _RAW_SCHEMA)

    def report(self) -> DataFrame:
        """Return the ledger with each file's row count in the raw table."""
        row_counts = self.raw().groupBy("file_path").count()
        return (
            self.ledger()
            .join(row_counts, "file_path", "left")
            .selectExpr(
                "file_path",
                "run_no",
                "outcome",
                "duplicate_of",
                "coalesce(count, 0) AS row_count",
            )
        )

    def _with_originals(self, files: DataFrame) -> DataFrame:
        """Add `original`: the path already loaded for the digest, or else the first to arrive."""
        loaded = self.ledger().filter("outcome = 'loaded'")
        loaded = loaded.selectExpr("digest", "file_path AS known")
        originals = (
            files.groupBy("digest")
            .agg(expr("min_by(file_path, struct(arrived_at, file_path)) AS earliest"))
            .join(loaded, "digest", "left")
            .selectExpr("digest", "coalesce(known, earliest) AS original")
        )
        # Materialize first so AQE can split partitions skewed by a digest with many duplicates.
        return files.join(materialize(originals, "originals"), "digest")

    def _handle(self, new_files: DataFrame, run_no: int) -> dict[str, DataFrame]:
        """Build the raw rows and ledger entries from the `content` of `new_files`."""
        parsed = parse_files(
            new_files.withColumn("digest", sha2("content", 256)),
            names=each_child(None, NAME),
            records=each_child(None, TREE),
        )
        files = materialize(with_rejection_reason(parsed).drop("content"), "new-files")
        outcome = expr("""
            CASE WHEN reason IS NOT NULL THEN 'rejected'
                 WHEN original != file_path THEN 'duplicate' ELSE 'loaded' END""")
        files = self._with_originals(files).withColumn("outcome", outcome)

        elements = unnest(
            files.filter("outcome = 'loaded'"), "records", "element_pos", "element"
        )
        raw = elements.selectExpr(
            "file_path",
            "root_name",
            "element_pos",
            "element",
            "names[element_pos] AS element_name",
        )
        ledger = files.selectExpr(
            "file_path",
            f"{run_no} AS run_no",
            "outcome",
            "IF(outcome = 'duplicate', original, NULL) AS duplicate_of",
            "reason",
            "digest",
        )
        return {"raw": store_trees(raw, "element"), "ledger": ledger}

    def run(
        self,
        folder: str,
        pattern: str = ALL_FILES_PATTERN,
        before: date | None = None,
        arrivals: DataFrame | None = None,
    ) -> None:
        """Process the matching files that are not yet in the ledger, without opening any others.

        If `before` is set, files that arrived at or after it are deferred to a later run, which
        keeps partially written files out of the ledger. A file's arrival time is its modification
        time, unless `arrivals` has an `arrived_at` for its `file_path`.
        """
        listing = list_files(self.spark, folder, pattern)
        if arrivals is not None:
            first_arrivals = arrivals.groupBy("file_path").agg(
                F.min("arrived_at").alias("logged_at")
            )
            listing = listing.join(first_arrivals, "file_path", "left").selectExpr(
                "file_path", "length", "coalesce(logged_at, arrived_at) AS arrived_at"
            )
        listing = arrived(listing, before=before)
        new_files = materialize_listing(
            listing.join(self.ledger(), "file_path", "left_anti")
        )
        run_no = self.last_commit()[0] + 1
        with disable_variant_shredding(self.spark), self.commit(
            f"run{run_no}"
        ) as commit:
            if not new_files.isEmpty():
                commit.write(**self._handle(with_content(new_files, folder), run_no))
