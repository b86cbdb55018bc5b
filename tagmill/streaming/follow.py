"""Writes a stream to a commit store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import StreamingQuery

from tagmill.sinks.store import Commit, Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query, or resume from the store's checkpoint, committing batches via `write_batch`.

    `trigger_interval` is a duration such as `"1 minute"`. Without it, the query processes all
    available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if label == store.last_commit()[1]:
            # This batch was committed just before the query stopped. Replay only to update state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(label) as commit:
            write_batch(batch_df, commit)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregate_stream(
    aggregated_df: DataFrame, store: Store, table: str, trigger_interval: str | None
) -> StreamingQuery:
    """Run an aggregation via `start_stream`, appending only each batch's updated rows to `table`.

    The store's `condense` must keep the latest row for each key.
    """
    return start_stream(
        aggregated_df,
        store,
        lambda batch_df, commit: commit.write(**{table: batch_df}),
        trigger_interval,
        "update",
    )


def _is_first_in_batch(keys: pd.Series) -> pd.Series:
    return ~keys.duplicated()


def deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of a `dropDuplicates` on `key`.

    Streaming `dropDuplicates` has no partial aggregation, so it would otherwise shuffle every
    duplicate of a key to a single task.
    """
    return stream_df.where(
        pandas_udf(_is_first_in_batch, "boolean").asNondeterministic()(key)
    )
