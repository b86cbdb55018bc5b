"""Build size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count, xxhash64

from tagmill.llm.words import null_to_empty
from tagmill.sinks.scratch import materialize_with_metric


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    is_positive: Column,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `(id, text, positive)` for the rows of `docs` matching up to `max_examples` labelled ids.

    Ids are sampled by hash, so the result is deterministic. `is_positive` is a predicate on
    `labels`. Rows with a null predicate or id are dropped, and an id with multiple labels is
    positive if any label is. Only the sampled ids are broadcast, which avoids shuffling the texts.
    """
    id_labels = labels.select(
        col(id_column).alias("id"), is_positive.alias("positive")
    ).dropna()
    id_labels = id_labels.groupBy("id").agg(bool_or("positive").alias("positive"))
    texts = docs.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    matched_labels = id_labels.join(texts.select("id").distinct(), "id")
    matched_labels, n_ids = materialize_with_metric(
        matched_labels, "labelled-ids", count("*")
    )
    # Downsample before the limit, or every partition would send `max_examples` rows to one task.
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    downsampled = matched_labels.filter(sample_key * n_ids <= 1.1 * max_examples + 100)
    return texts.join(
        broadcast(downsampled.orderBy(sample_key, "id").limit(max_examples)), "id"
    )
