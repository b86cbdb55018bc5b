"""Find near-duplicate vectors by counting collisions in sorted random projections.

Unit vectors are projected onto random directions, and each projection is sorted. Two vectors
*collide* in a projection if one falls within the window centred on the other (Huang et al., VLDB
2015). A pair at the cosine similarity threshold collides in each projection with a known
probability, so the binomial distribution gives the collision count that meets the target recall.
Exact cosine similarity is computed only for candidate pairs that reach this count.

Each window contains a fixed fraction of the sorted vectors, so counting over a whole group would be
quadratic. Projections are therefore sorted per LSH bucket (`cell`): random hyperplanes bisect a
group until its buckets are small, using as many hash tables (`cut`) as the target recall requires.
Oversized buckets are split into blocks, and each pair of blocks (a tile) is processed as one task,
so every pair of vectors in a bucket is considered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tagmill.llm.components import min_member_per_component, union_sets
from tagmill.llm.skew import salted_left_join
from tagmill.sinks.scratch import materialize

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 1.5
# Minimum collision probability per projection for such a pair: 0.866 in high dimensions, 0.855 in 5.
_COLLISION_PROBABILITY = 0.855
_VERIFY_BATCH_VALUES = 1 << 18
_BUCKET_KEYS = ["group", "depth", "cut", "cell"]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, avoiding intermediate overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@dataclass(frozen=True)
class LshSearch:
    """Similarity threshold and tuning parameters for the LSH search.

    A pair whose cosine similarity equals `threshold` is found with probability at least `recall`,
    and closer pairs with higher probability. Buckets average at most `cell_rows` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must be in (0, 1), and projections 1 to 255"
            )

    @property
    def _allowed_miss(self) -> float:
        """False negative budget per stage, split evenly between bucketing and collision counting."""
        return (1 - self.recall) / 2

    def least_collisions(self) -> int:
        """Return the highest collision cutoff that meets the recall target at the threshold."""
        p_collision = _COLLISION_PROBABILITY
        n_projections = self.projections
        p_miss = 0.0
        for k in range(n_projections):
            p_miss += (
                math.comb(n_projections, k)
                * p_collision**k
                * (1 - p_collision) ** (n_projections - k)
            )
            if p_miss > self._allowed_miss:
                return k
        return n_projections

    def cuts(self, depth: int) -> int:
        """Return how many hash tables of `depth` hyperplanes are needed for the target recall."""
        p_separated = 1 - (1 - math.acos(self.threshold) / math.pi) ** depth
        return math.ceil(math.log(self._allowed_miss, p_separated)) if depth else 1

    def planes(self, dimensions: int, depth: int) -> np.ndarray:
        """Generate random hyperplanes, indexed by hash table, dimension and level."""
        shape = self.cuts(depth), dimensions, depth
        return np.random.default_rng([self.seed, 1]).standard_normal(shape)

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections in which each pair of query and target unit vectors collides."""
        shape = self.projections, queries.shape[1]
        directions = _l2_normalize(
            np.random.default_rng([self.seed, 2]).standard_normal(shape)
        )
        half_width = _WINDOW_DEVIATIONS * math.sqrt(
            (2 - 2 * self.threshold) / queries.shape[1]
        )
        rank_dtype = np.min_scalar_type(len(targets))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for centres, points in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(points)
            ranks = np.argsort(order).astype(rank_dtype)
            bounds = np.searchsorted(
                points[order], [centres - half_width, centres + half_width]
            )
            start, end = bounds.astype(rank_dtype)[:, :, None]
            # Unsigned subtraction wraps around, so ranks below `start` also fail this check.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts


def _hash_to_buckets(unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return each vector's bucket id in each hash table."""
    return (unit_vectors @ planes > 0) @ (1 << np.arange(planes.shape[-1]))


def _bucket_ids(search: LshSearch, vector: Column, depth: Column) -> Column:
    def hash_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_planes = cache(search.planes)
        for vectors, depths in batches:
            unit_vectors = (_l2_normalize(vec.values.to_numpy()) for vec in vectors)
            bucket_ids = [
                _hash_to_buckets(u, get_planes(len(u), d))
                for u, d in zip(unit_vectors, depths.to_pylist())
            ]
            yield pa.array(bucket_ids, pa.list_(pa.int64()))

    return arrow_udf(hash_batches, "array<long>")(vector, depth)


def _assign_tiles(nodes: DataFrame, search: LshSearch) -> DataFrame:
    """Assign each node to its buckets, a `block` in each, and every tile containing that block."""
    required_depth = ceil(log2(count("*") / search.cell_rows))
    spaces = nodes.groupBy("space").agg(
        F.min("node").alias("group"), greatest(required_depth, lit(0)).alias("depth")
    )
    bucket_ids = _bucket_ids(search, col("vector"), col("depth"))
    bucketed = salted_left_join(nodes, spaces, ["space"], "node").select(
        "node", "group", "depth", posexplode(bucket_ids).alias("cut", "cell")
    )
    bucketed = materialize(bucketed, "cells")
    block_counts = bucketed.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / search.cell_rows).alias("blocks")
    )
    block_pairs = salted_left_join(bucketed, block_counts, _BUCKET_KEYS, "node").select(
        *_BUCKET_KEYS,
        "node",
        pmod(xxhash64("node"), "blocks").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return block_pairs.withColumns(tile_keys).drop("other")


def _link_tile(search: LshSearch, tile: pa.Table) -> pa.Table:
    """Return the linked row count and union-find root for each linked node in a tile."""
    depth, table_index, low, high = (
        tile[name][0].as_py() for name in ("depth", "cut", "low", "high")
    )
    nodes, row_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = _l2_normalize(
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    queries = np.flatnonzero(block_ids == low)
    targets = np.flatnonzero(block_ids == high)

    is_candidate = (
        search.collisions(unit_vectors[queries], unit_vectors[targets])
        >= search.least_collisions()
    )
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    left, right = queries[left], targets[right]
    # To avoid double counting, keep a pair only in the first hash table where it shares a bucket.
    for prior_buckets in _hash_to_buckets(
        unit_vectors, search.planes(unit_vectors.shape[1], depth)[:table_index]
    ):
        is_separated = prior_buckets[left] != prior_buckets[right]
        left = left[is_separated]
        right = right[is_separated]

    similarity = np.empty(len(left))
    batch_size = _VERIFY_BATCH_VALUES // unit_vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        similarity[batch] = np.einsum(
            "ij,ij->i", unit_vectors[left[batch]], unit_vectors[right[batch]]
        )
    left = left[similarity >= search.threshold]
    right = right[similarity >= search.threshold]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, row_counts[right])
    np.add.at(link_counts, right, row_counts[left])
    roots = union_sets(np.arange(len(nodes)), left, right)
    return pa.table(
        {"node": nodes, "links": link_counts, "leader": nodes[roots]}
    ).filter(link_counts > 0)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    search: LshSearch = LshSearch(),
    *,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, `n_links`, `component_id` and `kept`.

    Two rows are linked if the search finds the pair and their double-precision cosine similarity
    meets the threshold. If `within` is set, only rows with the same non-null value in that column
    are compared. `n_links` counts the other directly linked rows, including identical vectors and
    duplicate rows. `component_id` is the minimum id in the connected component, and `kept` flags
    the rows with that id. A null id is chosen only if the component has no non-null id.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never
    linked. Vectors of different dimensions are never linked to each other.
    """
    vector = col(vector_column)
    group_key = col(within) if within else lit(0)
    # Deduplicate identical vectors before searching, then join results back on this 128-bit digest.
    digest = array(*(xxhash64(lit(seed), group_key, vector) for seed in range(2)))
    rows = vectors.select(
        col(id_column).alias("id"),
        when(group_key.isNotNull() & _is_valid_vector(vector), digest).alias("digest"),
        struct(group_key.alias("label"), size(vector).alias("length")).alias("space"),
        vector.alias("vector"),
    )
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "space", "vector")
    nodes = grouped.agg(count("*").alias("copies"), F.min("id").alias("member"))
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    tiles = _assign_tiles(nodes, search).join(
        nodes.select("node", "copies", "vector"), "node"
    )
    links = tiles.groupBy(*_BUCKET_KEYS, "low", "high").applyInArrow(
        lambda tile: _link_tile(search, tile), "node long, links long, leader long"
    )
    links = materialize(links, "links")
    edges = links.filter("node != leader").selectExpr("node AS left", "leader AS right")
    results = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(min_member_per_component(nodes, edges), "node", "left")
        .selectExpr(
            "digest",
            "nvl(links, 0) + copies - 1 AS links",
            "nvl(least, member) AS least",
        )
    )

    row_digests = rows.select(
        "id", "digest", monotonically_increasing_id().alias("row")
    )
    component_id = coalesce("least", "id")
    return salted_left_join(
        materialize(row_digests, "digests"), results, ["digest"], "row"
    ).select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
