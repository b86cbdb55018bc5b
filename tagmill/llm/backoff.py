"""Score texts with a stupid-backoff n-gram model (Brants et al., EMNLP 2007).

A word's score is `count(n-gram) / count(context)` for the longest known n-gram ending at that word,
multiplied by `backoff` for each longer n-gram that is unknown. The model is fully distributed and
never loaded into a single process. For each n-gram order:

1. Explode blocks of documents into n-grams and partition them by hash.
2. Aggregate each partition to build the count table.
3. Join each partition of the count table to the exploded n-grams in the same partition.

The counts are then regrouped by block, and the scores are summed per document.

Words and n-grams are represented as 64-bit hashes. Counts are pre-aggregated within each block, so
frequent words do not become hot keys. Each block emits a single row of arrays per partition,
because one row per n-gram would increase shuffle size and runtime several times over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, monotonically_increasing_id, try_divide

from tagmill.llm.words import null_to_empty
from tagmill.session import setting
from tagmill.sinks.scratch import materialize, materialize_with_metric

_SPARK_CONF = {
    # Clean up the shuffle files for each n-gram order before writing those for the next.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each block is a multi-megabyte row, so avoid reading thousands of rows per batch.
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.parquet.compression.codec": "zstd",
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARTITIONS_PER_TASK = 8


@dataclass(frozen=True)
class StupidBackoff:
    """Model settings. The block and partition sizes limit task memory and do not affect scores."""

    order: int = 3
    backoff: float = 0.4
    block_words: int = 1 << 21
    partition_words: int = 1 << 22


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[tuple[int, pa.Table]]:
    """Tokenize texts and yield pairs of a task-local block id and `(id, words, size)` rows."""
    next_offset = 0
    for batch in batches:
        texts = pc.ascii_trim_whitespace(batch["text"])
        # Replace blank texts with null so that splitting does not produce an empty token.
        words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
        sizes = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        rows = pa.table({"id": batch["id"], "words": words, "size": sizes})
        offsets = np.cumsum(np.append(next_offset, sizes + 1))
        block_ids, starts = np.unique(offsets[:-1] // block_words, return_index=True)
        yield from zip(
            block_ids,
            (rows[start:end] for start, end in pairwise([*starts, len(rows)])),
        )
        next_offset = offsets[-1]


def _encode_block(rows: pa.Table) -> pa.RecordBatch:
    """Dictionary-encode documents into a single row, hashing only the distinct words."""
    words = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays(
                [0, len(rows)], rows["id"].combine_chunks()
            ),
            "sizes": [rows["size"].to_numpy()],
            "vocabulary": [
                np.fromiter(
                    map(xxhash.xxh64_intdigest, distinct_words), np.uint64
                ).tobytes()
            ],
            "codes": [words.indices.to_numpy().tobytes()],
            "n_words": [len(words)],
        }
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(_split_into_blocks(batches, block_words), itemgetter(0)):
        yield _encode_block(pa.concat_tables(rows for _, rows in chunks))


def _build_blocks(
    docs: DataFrame, doc_id: Column, text_column: str, block_words: int
) -> tuple[DataFrame, int]:
    """Return whole documents as numbered blocks of hashed words, along with the total word count."""
    texts = docs.select(doc_id.alias("id"), null_to_empty(text_column).alias("text"))
    packed = texts.mapInArrow(
        partial(_pack_blocks, block_words=block_words),
        f"ids array<{texts.dtypes[0][1]}>, sizes array<long>, vocabulary binary, codes binary,"
        " n_words long",
    )
    blocks = packed.withColumn("block", monotonically_increasing_id())
    return materialize_with_metric(blocks, "word-blocks", F.sum("n_words"))


def _unpack_block_words(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's vocabulary and the vocabulary index of the word at each position."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_buffer(), np.uint64)
    return vocabulary, np.frombuffer(block["codes"][0].as_buffer(), np.int32)


def _extract_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of n-grams that do not cross a document boundary."""
    words = np.take(*_unpack_block_words(block))
    ngrams = words
    for _ in range(1, order):
        context = np.roll(ngrams, 1) * _HASH_MULTIPLIER
        ngrams = context ^ context >> 32 ^ words
    sizes = _flat(block["sizes"])
    first_valid_end = np.repeat(np.cumsum(sizes) - sizes + order - 1, sizes)
    end_positions = np.flatnonzero(np.arange(len(words)) >= first_valid_end)
    return end_positions, ngrams[end_positions]


def _explode_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    """Return `(block, partition, grams, counts)`: each block's distinct n-grams by hash range."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            ngrams, counts = np.unique(
                _extract_ngrams(block, order)[1], return_counts=True
            )
            partition_ids, starts = np.unique(
                (ngrams >> 32) * n_partitions >> 32, return_index=True
            )
            offsets = np.append(starts, len(ngrams)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(partition_ids)),
                    "partition": partition_ids.astype(np.int64),
                    "grams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )

    schema = "block long, partition long, grams array<long>, counts array<int>"
    return blocks.drop("ids").mapInArrow(explode_blocks, schema)


def _build_count_table(exploded: DataFrame, n_held_out: int) -> DataFrame:
    """Return `(partition, gram, count)`, subtracting `n_held_out` and keeping positive counts."""

    def count_partition(partition: pa.Table) -> pa.Table:
        ngrams, inverse = np.unique(_flat(partition["grams"]), return_inverse=True)
        counts = (
            np.bincount(inverse, _flat(partition["counts"])).astype(np.int64)
            - n_held_out
        )
        partition_ids = pa.repeat(partition["partition"][0], len(ngrams))
        return pa.table(
            {"partition": partition_ids, "gram": ngrams, "count": counts}
        ).filter(counts > 0)

    schema = "partition long, gram long, count long"
    return exploded.groupBy("partition").applyInArrow(count_partition, schema)


def _join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Return `(block, partition, counts)` with the count of each n-gram, or zero if unmatched."""

    def join_partition(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        ngrams = queries["grams"].combine_chunks()
        counts = (
            lookup["count"]
            .take(pc.index_in(ngrams.values, lookup["gram"]))
            .fill_null(0)
        )
        count_lists = pa.ListArray.from_arrays(ngrams.offsets, counts.combine_chunks())
        return queries.select(["block", "partition"]).append_column(
            "counts", count_lists
        )

    cogrouped = exploded.groupBy("partition").cogroup(count_table.groupBy("partition"))
    return cogrouped.applyInArrow(
        join_partition, "block long, partition long, counts array<long>"
    )


def _sum_scores(
    blocks: DataFrame, ngram_counts: DataFrame, model: StupidBackoff, total_words: int
) -> DataFrame:
    """Return `(id, n_words, log_score)` using counts for all orders in a corpus of `total_words`."""

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        def lookup_counts(ngrams: np.ndarray, order: int) -> np.ndarray:
            # Partitions are hash ranges, so sorting by partition aligns counts with sorted n-grams.
            order_counts = block_counts.filter(
                pc.equal(block_counts["order"], order)
            ).sort_by("partition")
            return _flat(order_counts["counts"])[
                np.unique(ngrams, return_inverse=True)[1]
            ]

        vocabulary, codes = _unpack_block_words(block)
        counts = lookup_counts(vocabulary, 1)[codes]
        scores = np.maximum(counts, 1) / max(total_words, 1)
        for order in range(2, model.order + 1):
            end_positions, ngrams = _extract_ngrams(block, order)
            context_counts = counts
            counts = np.zeros_like(counts)
            counts[end_positions] = lookup_counts(ngrams, order)
            scores[end_positions] *= model.backoff
            matched = np.flatnonzero(counts)
            scores[matched] = counts[matched] / np.maximum(
                context_counts[matched - 1], counts[matched]
            )
        sizes = _flat(block["sizes"])
        log_scores = np.bincount(
            np.repeat(np.arange(len(sizes)), sizes), np.log(scores), len(sizes)
        )
        ids = pc.list_flatten(block["ids"])
        return pa.table(
            {"id": ids, "n_words": sizes, "log_score": log_scores.astype(np.float64)}
        )

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    cogrouped = blocks.groupBy("block").cogroup(ngram_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, f"id {id_type}, n_words long, log_score double"
    )


def score_documents(
    docs: DataFrame,
    model: StupidBackoff = StupidBackoff(),
    corpus: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_words`, `log_score` and `perplexity`.

    N-grams are counted over all texts in `corpus`. If it is omitted, `docs` is scored against
    itself using leave-one-out counts; otherwise every n-gram would be known from its own occurrence.

    `log_score` is the sum of the natural logarithms of the word scores, and `perplexity` is
    `exp(-log_score / n_words)`. Words at the start of a text use the shorter context available,
    and unknown words get a count of one. Null or blank texts have a score of 0 and null perplexity.
    """
    spark = docs.sparkSession
    with ExitStack() as stack:
        for key, value in _SPARK_CONF.items():
            stack.enter_context(setting(spark, key, value))
        blocks, n_words = _build_blocks(
            docs, col(id_column), text_column, model.block_words
        )
        corpus_blocks, n_corpus_words, n_held_out = blocks, n_words, int(corpus is None)
        if corpus is not None:
            corpus_blocks, n_corpus_words = _build_blocks(
                corpus, lit(0), text_column, model.block_words
            )
        n_partitions = max(
            _PARTITIONS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(max(n_words, n_corpus_words) / model.partition_words),
        )

        counts_by_order = []
        for order in range(model.order, 0, -1):
            doc_ngrams = _explode_ngrams(blocks, order, n_partitions)
            # When both inputs are the same, Spark reuses one shuffle for the count and the join.
            corpus_ngrams = (
                doc_ngrams
                if corpus is None
                else _explode_ngrams(corpus_blocks, order, n_partitions)
            )
            joined = _join_counts(
                doc_ngrams, _build_count_table(corpus_ngrams, n_held_out)
            )
            counts_by_order.append(
                materialize(joined, "ngram-counts").withColumn("order", lit(order))
            )
        scores = _sum_scores(
            blocks,
            reduce(DataFrame.union, counts_by_order),
            model,
            n_corpus_words - n_held_out,
        )
        scores = materialize(scores, "scores")

    perplexity = exp(-try_divide("log_score", "n_words")).alias("perplexity")
    return scores.select(col("id").alias(id_column), "n_words", "log_score", perplexity)
