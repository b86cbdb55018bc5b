"""Mixes sources to target weights by sampling blocks of tokens.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
The output is a sequence of shards, each of which allocates its slots to sources by sampling from a
multinomial distribution. A source's n-th slot is mapped to a block by a pseudorandom permutation
that changes every epoch (pass over the source), so each epoch samples without replacement.
Slots are then joined to blocks by index. Only the list of sources is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tagmill.functions.arrays import bind_once
from tagmill.llm.skew import with_offsets
from tagmill.llm.words import SPACE, WORD
from tagmill.sinks.scratch import materialize

# Limits the size of the source list, which is broadcast because every shard samples from it.
MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 6
_SOURCE_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "index": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "quota": pa.int64(),
        "slots": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and output layout for a mix.

    `weights` is either a mapping by source, where unlisted sources get weight 0, or a sequence
    cycled over the sources in code-point order, nulls last. The mix targets `scale` times the total
    token count, with each source capped at `max_epochs` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return token targets in source order, redistributing any shortfall by weight."""
        names = sorted(sizes, key=lambda name: (name is None, name))
        if isinstance(self.weights, Mapping):
            raw_weights = [self.weights.get(name, 0) for name in names]
        else:
            raw_weights = islice(cycle(self.weights), len(names))
        weights = {
            name: Fraction(weight)
            for name, weight in zip(names, raw_weights)
            if weight > 0
        }
        targets = dict.fromkeys(names, Fraction(0))
        budget = Fraction(str(self.scale)) * sum(sizes.values())
        weight_sum = sum(weights.values())
        for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
            share = budget * weights[name] / weight_sum
            targets[name] = min(share, Fraction(self.max_epochs * sizes[name]))
            budget = budget - targets[name]
            weight_sum = weight_sum - weights[name]
        return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each `index` through the permutation of `range(size)` determined by `key`.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range,
    so no lookup table is needed. Out-of-range indexes are returned unchanged.
    """
    permuted, limit, key = (values.astype(np.uint64) for values in (index, size, key))
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(permuted < limit)
    while len(pending):
        bits = half_bits[pending]
        high, low = np.divmod(permuted[pending], np.uint64(1) << bits)
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = ((low << 3) + key[pending] + round_index) * np.uint64(
                0x9E3779B97F4A7C15
            )
            round_hash = (round_hash ^ round_hash >> 32) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ round_hash >> (64 - bits)
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= limit[pending]]
    return permuted.astype(np.int64)


def _permute_column(index: Column, size: Column, key: Column) -> Column:
    def permute_batch(indexes: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indexes.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    return arrow_udf(permute_batch, "long").asNondeterministic()(index, size, key)


def _plan_sources(docs: DataFrame, config: MixConfig) -> pa.Table:
    """Compute each source's integer token `quota` and the number of `slots` it needs."""
    sizes = dict(docs.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    rows = []
    for index, (source, target) in enumerate(config.targets(sizes).items()):
        size, quota = sizes[source], round(target)
        epochs, remainder = divmod(quota, size or 1)
        slots = epochs * -(-size // config.block_tokens) + -(
            -remainder // config.block_tokens
        )
        rows.append((source, index, size, float(target), quota, slots))
    return pa.Table.from_pylist(
        [dict(zip(_SOURCE_PLAN_SCHEMA.names, row)) for row in rows], _SOURCE_PLAN_SCHEMA
    )


def _pack_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per block a document overlaps, with the document's offset in its source."""
    docs_with_offsets = with_offsets(
        docs.filter("size > 0").select("index", "draw", "size", "row"),
        "index",
        ["draw", "size", "row"],
        "size",
    )
    block_size = config.block_tokens
    blocks = (
        f"sequence(`offset` div {block_size}, (`offset` + size - 1) div {block_size})"
    )
    return docs_with_offsets.selectExpr(
        "index", f"explode({blocks}) AS block", "row", "`offset`", "size"
    )


def _sample_slots(
    sources: DataFrame, slot_counts: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return one row per slot, with its `shard`, source and slot number within that source.

    Sampled counts are capped at each source's remaining slots. The last shard takes all remaining
    slots, so every source meets its quota regardless of the sampled counts.
    """
    n_shards = math.ceil(slot_counts.sum() / config.shard_blocks)

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            rng = np.random.default_rng([config.seed, shard])
            counts = rng.multinomial(
                config.shard_blocks, slot_counts / slot_counts.sum()
            )
            counts = slot_counts if shard == n_shards - 1 else counts
            index = np.flatnonzero(counts).astype(np.int32)
            columns = {
                "shard": [shard] * len(index),
                "index": index,
                "n": counts[index],
            }
            yield pa.record_batch(columns)

    samples = sources.sparkSession.range(n_shards).mapInArrow(
        sample_counts, "shard long, index int, n long"
    )
    allocations = with_offsets(samples, "index", ["shard"], "n").join(sources, "index")
    slot_numbers = expr("sequence(`offset`, least(`offset` + n, slots) - 1)")
    return allocations.filter("`offset` < slots").withColumn(
        "slot", explode(slot_numbers)
    )


def _assign_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a `position` in its shard, a `block` and a token capacity (`room`).

    A source's trailing partial block is not permuted and comes last in every epoch. A slot's token
    offset can then be derived from its number alone, so the last slot can end exactly at the quota.
    """
    block_size = config.block_tokens
    size = col("source_size")
    n_blocks = f"((source_size + {block_size} - 1) div {block_size})"
    epoch = expr(f"slot div {n_blocks}")
    step = expr(f"slot % {n_blocks}")
    key = xxhash64(lit(config.seed), "index", epoch)
    sort_keys = xxhash64(lit(config.seed), "index", "slot"), "index", "slot"
    return slots.select(
        "shard",
        (row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1).alias(
            "position"
        ),
        "index",
        epoch.alias("epoch"),
        _permute_column(step, expr(f"source_size div {block_size}"), key).alias(
            "block"
        ),
        least(col("quota") - epoch * size - step * block_size, lit(block_size)).alias(
            "room"
        ),
    )


@dataclass(frozen=True)
class MixPlan:
    """A mapping of document token spans to output blocks.

    `documents` stores each input row in the struct `doc`, keyed by a unique `row` id. Each row of
    `spans` maps `length` tokens of a document, starting at token `start`, to offset `at` of the
    block at `position` in `shard`, for the source's `epoch`. All indexes are zero-based.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with its source's `source_size` and `target`, and tokens `taken`."""
        token_counts = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        joined = self.documents.join(token_counts, "row", "left").fillna(0, "taken")
        doc = col("doc")
        for name in ("source_size", "target", "taken"):
            doc = doc.withField(name, col(name))
        return joined.select(doc.alias("doc")).select("doc.*")

    def blocks(self, tokens_column: str) -> DataFrame:
        """Build `(shard, position, source, tokens)` blocks by slicing the input token arrays."""
        span = struct("shard", "position", "at", "start", "length")
        doc_spans = self.spans.groupBy("row").agg(collect_list(span).alias("spans"))
        tokens = col("doc")[tokens_column]
        slices = transform(
            "spans",
            lambda s: s.withField(
                "tokens", F.slice(tokens, s["start"] + 1, s["length"])
            ),
        )
        segments = self.documents.join(doc_spans, "row").select(
            "source", inline(slices)
        )
        ordered_tokens = sort_array(collect_list(struct("at", "tokens")))["tokens"]
        slots = segments.groupBy("shard", "position", "source")
        return slots.agg(flatten(ordered_tokens).alias("tokens"))

    def excerpts(self, text_column: str = "text") -> DataFrame:
        """Return each input row once per epoch that samples it, treating words as tokens.

        Fully sampled rows are unchanged. In other rows, the text contains only the sampled words.
        """
        doc_spans = self.spans.groupBy("row", "epoch").agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(struct("start", "length"))).alias("spans"),
        )

        def build_excerpt(words: Column) -> Column:
            slices = transform(
                "spans", lambda s: F.slice(words, s["start"] + 1, s["length"])
            )
            return concat_ws("", flatten(slices))

        text = col("doc")[text_column]
        spaced_words = regexp_extract_all(text, lit(f"{WORD}{SPACE}*"), 0)
        excerpt = when(col("taken") == col("size"), text).otherwise(
            bind_once(spaced_words, build_excerpt)
        )
        doc = col("doc").withField(f"`{text_column}`", excerpt)
        return (
            self.documents.join(doc_spans, "row")
            .select(doc.alias("doc"))
            .select("doc.*")
        )


def mix_sources(
    docs: DataFrame,
    size: Column,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Plan a weighted mix of `docs`, where `size` is each document's token count.

    Each source contributes its target, rounded to whole tokens, and no token is sampled more than
    `max_epochs` times. Every block is full except a source's last in each epoch. The plan is
    reproducible regardless of input partitioning, though rows with the same source, id and size may
    swap places.

    A null source is treated as a regular source. A null size is treated as 0, so the row is never
    sampled. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row"),
        col(source_column).cast("string").alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(config.seed), id_column).alias("draw"),
        struct("*").alias("doc"),
    )
    indexed_docs = materialize(indexed_docs, "mix-documents")
    plan = _plan_sources(indexed_docs, config)
    sources = docs.sparkSession.createDataFrame(plan)
    sources = broadcast(sources.withColumnRenamed("source", "name"))
    documents = indexed_docs.join(sources, col("source").eqNullSafe(col("name")))

    slots = _assign_blocks(
        _sample_slots(sources, plan["slots"].to_numpy(), config), config
    )
    block_start = col("block") * config.block_tokens
    offset = col("offset")
    span_start = greatest(offset, block_start)
    span_end = least(offset + col("size"), block_start + col("room"))
    spans = slots.join(_pack_documents(documents, config), ["index", "block"]).select(
        "shard",
        "position",
        (span_start - block_start).alias("at"),
        "epoch",
        "row",
        (span_start - offset).alias("start"),
        (span_end - span_start).alias("length"),
    )
    return MixPlan(
        documents.select("row", "source", "size", "source_size", "target", "doc"),
        spans.filter("length > 0"),
    )
