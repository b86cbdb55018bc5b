"""The first step of every load: land the raw records and reject files that cannot be loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, expr, when

from tagmill.functions.fields import TREE, Field
from tagmill.operators.lateral import unnest
from tagmill.operators.records import (
    mark_all_variant,
    json_column,
    store_trees,
    stored_columns,
)
from tagmill.sinks.tables import RAW_SUFFIX, REJECTED_SUFFIX, Run
from tagmill.sources.documents import (
    FILE_KEY,
    document_column,
    error_reason,
    parse_files,
)
from tagmill.sources.feeds import Feed


class LoadResult(NamedTuple):
    """The tables and output rows of a completed load."""

    run: Run
    rows: DataFrame
    preview_size: int

    def preview(self) -> DataFrame:
        """Return up to `preview_size` rows, in no particular order."""
        return self.rows.limit(self.preview_size)

    def rejected(self) -> DataFrame:
        """Return the rejected rows, each with a `reason`."""
        return self.run.read(REJECTED_SUFFIX)


def with_rejection_reason(parsed: DataFrame, *refusals: Column) -> DataFrame:
    """Add a `reason` column: the file's parse error, or else the first non-null of `refusals`.

    The document column is set to null for files that are not rejected.
    """
    document_col = document_column(parsed)
    validated = parsed.withColumn("reason", coalesce(error_reason(), *refusals))
    return validated.withColumn(
        document_col, when(col("reason").isNotNull(), col(document_col))
    )


def select_rejected_rows(validated: DataFrame, *columns: str) -> DataFrame:
    """Select the rows that have a `reason`, rebalanced to avoid writing many small files."""
    return (
        validated.filter("reason IS NOT NULL")
        .select(*columns, "reason")
        .hint("rebalance")
    )


def select_rejected_files(validated: DataFrame) -> DataFrame:
    """Select the files rejected by `with_rejection_reason`, with their original documents."""
    return select_rejected_rows(validated, *FILE_KEY, document_column(validated))


class Landing:
    """Lands a feed's files as raw records; see `tagmill.operators.records` for the storage format.

    Each expression in `refusals` evaluates to a reason to reject a well-formed file, or null.
    `fields` are extracted from the root element for these expressions to use. Fields named in
    `repeated` are also copied onto every record.
    """

    def __init__(
        self,
        feed: Feed,
        files: DataFrame,
        refusals: Sequence[Column] = (),
        repeated: Sequence[str] = (),
        fields: Mapping[str, Field] | None = None,
    ) -> None:
        parsed = parse_files(
            files, feed.root, records=feed.for_records(TREE), **(fields or {})
        )
        self._feed = feed
        self._raw = [
            *FILE_KEY,
            *repeated,
            feed.position,
            *stored_columns(feed.raw_column),
        ]
        self._rejected = [*FILE_KEY, document_column(files), "reason"]
        validated = with_rejection_reason(parsed, *refusals).select(
            *self._rejected,
            *repeated,
            expr("IF(reason IS NULL, records, NULL) AS records"),
        )
        # The outer explode keeps one row, with a null record, for each rejected file.
        rows = unnest(
            feed.once_per_file(validated),
            "records",
            feed.position,
            feed.raw_column,
            True,
        )
        rows = rows.filter(f"reason IS NOT NULL OR {feed.position} IS NOT NULL")
        self._rows = store_trees(rows, feed.raw_column)

    def write(self, run: Run) -> DataFrame:
        """Write the run's raw and rejected tables in one pass, and return the raw table.

        The same pass counts the trees that fall back from VARIANT to JSON, so the next layer does
        not have to scan for them.
        """
        tree_col = self._feed.raw_column
        fallback_metrics = Observation()
        rows = self._rows.observe(
            fallback_metrics, count(json_column(tree_col)).alias("trees")
        )
        layer = when(col("reason").isNull(), RAW_SUFFIX).otherwise(REJECTED_SUFFIX)
        run.write_split(
            rows, layer, {RAW_SUFFIX: self._raw, REJECTED_SUFFIX: self._rejected}
        )
        raw = run.read(RAW_SUFFIX)
        return raw if fallback_metrics.get["trees"] else mark_all_variant(raw, tree_col)
