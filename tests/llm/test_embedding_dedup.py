"""Test embedding deduplication against a brute-force all-pairs comparison."""

import math

import duckdb
import numpy as np
import pytest

from tagmill.llm import queries, queries_sql
from tagmill.llm.embedding_dedup import LshSearch, find_near_duplicate_vectors
from tests.helpers import assert_rows_equal, format_schema
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit `vector`."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 32))
    return list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic embeddings and return their directory and expected duplicate groups.

    Includes exact duplicates, a dense cluster, a transitive chain and pairs near the threshold.
    """
    rng = np.random.default_rng(5)
    vectors = random_unit_vectors(rng, 120)
    vectors += [vectors[0]] * 30 + [
        random_vector_at_cosine(rng, vectors[0], 0.99) for _ in range(90)
    ]
    vectors += [random_vector_at_cosine(rng, vec, 0.9299) for vec in vectors[10:30]]
    vectors += [random_vector_at_cosine(rng, vec, 0.9301) * 7 for vec in vectors[30:50]]
    for _ in range(15):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.95))
    rows = [
        (n, vec.tolist(), [1, 1, 1, 1, 1, 2, None][n % 7])
        for n, vec in enumerate(vectors)
    ]
    input_dir = tmp_path_factory.mktemp("vectors")
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    embeddings_df.write.parquet(f"{input_dir}/embeddings.parquet")
    connection = duckdb.connect().register("embeddings", embeddings_df.toArrow())
    return str(input_dir), connection.sql(queries_sql.VECTOR_GROUPS).fetchall()


def test_query_matches_reference_sql(spark, planted):
    input_dir, expected = planted
    assert max(row[1] for row in expected) > 80
    groups_df = queries.embedding_near_dedup(spark, input_dir)
    assert (
        format_schema(groups_df)
        == "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    assert_rows_equal(groups_df, expected)


def test_counts_each_pair_once_across_cells_and_blocks(spark, planted):
    input_dir, expected = planted
    embeddings_df = with_conflicting_columns(
        queries.read_table(spark, input_dir, "embeddings"), "node", "id", "kept"
    )
    groups_df = find_near_duplicate_vectors(
        embeddings_df, LshSearch(cell_rows=32), within="label"
    )
    assert_rows_equal(groups_df, expected)


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(6)
    base_vectors = random_unit_vectors(rng, 500)
    vectors = base_vectors + [
        random_vector_at_cosine(rng, vec, 0.93001) for vec in base_vectors
    ]
    embeddings_df = spark.createDataFrame(
        [(n, vec.tolist(), 0) for n, vec in enumerate(vectors)], SCHEMA
    )
    groups_df = find_near_duplicate_vectors(
        embeddings_df, LshSearch(recall=0.9, cell_rows=64)
    )
    assert 450 <= groups_df.filter("NOT kept").count() < 500


def test_unrelated_pairs_rarely_reach_collision_threshold():
    search = LshSearch()
    vectors = np.array(random_unit_vectors(np.random.default_rng(7), 600))
    assert (
        search.collisions(vectors[:300], vectors[300:]) >= search.least_collisions()
    ).mean() < 0.001


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (None, [2.0, 0.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, None)]
    expected += [(20, 1, 20, True), (21, 1, 20, False)]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    groups_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), within="label"
    )
    assert_rows_equal(groups_df, expected)


def test_empty_table(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)), []
    )
