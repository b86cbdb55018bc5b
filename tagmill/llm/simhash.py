"""Near-duplicate detection using SimHash and covering LSH tables (Pagh, SODA 2016).

Each fingerprint bit is assigned a non-zero vector of `radius + 1` bits. There is one hash table per
non-zero vector v, keyed on the bits whose vector has an odd dot product with v. For any `radius`
vectors, some v is orthogonal to all of them, so two fingerprints within the Hamming radius share a
bucket in at least one table. There are no false negatives.

Fingerprints in a bucket can differ only in the bits outside its key. Oversized buckets are split by
applying the same scheme to those bits, which also preserves every match. At radius 4 this leaves at
most 16 free bits, bounding each bucket at 65,536 distinct fingerprints for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from tagmill.llm.batches import map_texts
from tagmill.llm.components import min_member_per_component, union_sets
from tagmill.llm.skew import salted_left_join
from tagmill.sinks.scratch import materialize

_BITS = 64
_SHINGLE_SEED = 42
_MAX_RADIUS = 7
_HASH_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    # On bytes, `lower` affects only A-Z and `split` splits only on ASCII whitespace.
    words = text.encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)
    )
    hashes = np.fromiter(digests, ">u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in most of its shingles' XXH64 hashes.

    Shingles are sequences of `shingle_words` words with A-Z lowercased, including duplicates.
    Shorter text forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    return map_texts(
        text, lambda: partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed 64-bit covering masks that all include `fixed_mask`.

    For any `radius` bits outside `fixed_mask`, at least one mask excludes all of them.
    """
    num_tables = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    bit_values = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in free_bits]
    vectors = [position % num_tables + 1 for position in range(len(free_bits))]
    return [
        fixed_mask
        | sum(
            value
            for value, vector in zip(bit_values, vectors)
            if (vector & table).bit_count() % 2
        )
        for table in range(1, num_tables + 1)
    ]


def _build_buckets(nodes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return an array of fingerprints for each bucket that contains more than one."""
    masks = covering_masks(radius)
    masks_col = from_json(lit(str(masks)), "array<long>")
    split_masks = [covering_masks(radius, mask) for mask in masks]
    split_masks_col = from_json(lit(str(split_masks)), "array<array<long>>")
    bucket_key = col("node").bitwiseAND(col("mask"))

    entries = nodes.select("node", posexplode(masks_col).alias("table", "mask"))
    entries = entries.withColumn("key", bucket_key)
    bucket_sizes = entries.groupBy("table", "key").count()
    oversized_buckets = materialize(
        bucket_sizes.filter(col("count") > bucket_rows), "crowded-buckets"
    )
    selected_masks = when(col("count").isNull(), array("mask")).otherwise(
        split_masks_col[col("table")]
    )
    entries = entries.join(oversized_buckets, ["table", "key"], "left")
    entries = entries.select("node", explode(selected_masks).alias("mask")).withColumn(
        "key", bucket_key
    )
    # Buckets are now bounded and mostly singletons, so map-side aggregation would not help.
    buckets = entries.repartition("mask", "key").groupBy("mask", "key")
    members = buckets.agg(collect_list("node").alias("nodes"))
    return members.filter("size(nodes) > 1").select("nodes")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges with the same connectivity as each batch's same-bucket pairs within `radius`."""
    for batch in batches:
        fingerprints = batch["nodes"].flatten().to_numpy()
        bucket_sizes = batch["nodes"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        nodes, node_indexes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        positions = np.arange(len(fingerprints))
        for offset in range(1, bucket_sizes.max(initial=0)):
            positions = positions[positions + offset < bucket_end[positions]]
            differing_bits = (
                fingerprints[positions] ^ fingerprints[positions + offset]
            ).view(np.uint64)
            matches = positions[np.bitwise_count(differing_bits) <= radius]
            roots = union_sets(
                roots, node_indexes[matches], node_indexes[matches + offset]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"left": nodes[is_non_root], "right": nodes[roots][is_non_root]}
        )


def _assign_components(
    docs: DataFrame,
    id_column: str,
    fingerprints: Column,
    payload: Column,
    radius: int,
    bucket_rows: int,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns the columns `node` (fingerprint), `member` (sort key), `least` (the component's minimum
    sort key) and `carried` (`payload`).
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"radius must be from 0 to {_MAX_RADIUS}: tables double with each bit"
        )
    sort_key = struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        monotonically_increasing_id().alias("row"),
    )
    df = docs.select(
        fingerprints.alias("node"), sort_key.alias("member"), payload.alias("carried")
    )
    df = materialize(df, "fingerprints")
    nodes = materialize(
        df.groupBy("node").agg(F.min("member").alias("member")), "nodes"
    )
    edges = _build_buckets(nodes, radius, bucket_rows).mapInArrow(
        partial(_link_buckets, radius=radius), "left long, right long"
    )
    min_members = min_member_per_component(
        nodes, materialize(edges.distinct(), "links")
    )
    components = nodes.join(min_members, "node", "left").selectExpr(
        "node", "nvl(least, member) AS least"
    )
    return salted_left_join(df, components, ["node"], "member")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    bucket_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, hex `fingerprint` and `component_id`.

    Documents are connected if the Hamming distance between their fingerprints is at most `radius`.
    `component_id` is the minimum id in the connected component. All null and blank texts form one
    group. Rows with null ids are matched normally, and a group with only null ids has a null
    `component_id`. Buckets with more than `bucket_rows` fingerprints are split, which does not
    affect the result.
    """
    fingerprints = fingerprint(text_column, shingle_words)
    df = _assign_components(
        docs, id_column, fingerprints, col(id_column), radius, bucket_rows
    )
    return df.select(
        col("carried").alias(id_column),
        format_string("%016x", "node").alias("fingerprint"),
        col("least.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    bucket_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one full row per group in `near_duplicate_groups`.

    Keeps the row with the minimum id, nulls last. Ties are resolved by keeping the first row read.
    """
    fingerprints = fingerprint(text_column, shingle_words)
    df = _assign_components(
        docs, id_column, fingerprints, struct("*"), radius, bucket_rows
    )
    return df.filter("member.row = least.row").select("carried.*")
