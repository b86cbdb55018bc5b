"""Test the toxicity classifier on held-out data."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tagmill.llm import queries
from tagmill.llm.examples import sample_labelled_documents
from tagmill.llm.toxicity import (
    Ftrl,
    extract_features,
    hash_words,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import assert_rows_equal, format_schema, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic phrases: a single word, and a skip-gram that is toxic only in this order.
TOXIC_TEMPLATES = ["Grobnik!", "zarp {} fleem"]
NON_TOXIC_TEMPLATES = ["", "fleem {} zarp", "", ""]


def example(number):
    templates = TOXIC_TEMPLATES + NON_TOXIC_TEMPLATES
    template = templates[number % len(templates)]
    text = f"{generate_text(number, 20)} {template.format(generate_text(-number, 1))} {generate_text(number + 0.5, 20)}"
    return text, int(template in TOXIC_TEMPLATES)


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(1200)))
    label_rows = [
        *enumerate(labels),
        (0, 0),
        (2, None),
        (None, 1),
        (5000, 1),
        (1200, 0),
    ]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        label_rows, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    docs_df, labels_df = training
    return train_toxicity(
        with_conflicting_columns(docs_df, "toxic", "id"), labels_df, shard_bytes=150_000
    )


def test_ftrl_updates_match_published_algorithm():
    examples = [(hash_words(text), label) for text, label in map(example, range(30))]
    alpha, beta, l1, l2 = 0.5, 1.0, 0.2, 0.1
    z, n = {}, {}

    def compute_weight(i):
        z_i = z.get(i, 0)
        denominator = (beta + math.sqrt(n.get(i, 0))) / alpha + l2
        return 0 if abs(z_i) <= l1 else -(z_i - math.copysign(l1, z_i)) / denominator

    for word_hashes, label in examples * 2:
        indexes, values = extract_features(word_hashes)
        p = 1 / (
            1
            + math.exp(3 - sum(compute_weight(i) * x for i, x in zip(indexes, values)))
        )
        for i, x in zip(indexes, values.tolist()):
            g = (p - label) * x
            sigma = (math.sqrt(n.get(i, 0) + g * g) - math.sqrt(n.get(i, 0))) / alpha
            z[i], n[i] = (
                z.get(i, 0) + g - sigma * compute_weight(i),
                n.get(i, 0) + g * g,
            )

    fitted_weights = Ftrl(alpha, beta, l1, l2, epochs=2).fit(examples)
    assert fitted_weights[list(z)] == pytest.approx(
        [compute_weight(i) for i in z], abs=1e-4
    )


def test_learns_words_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = zip(*map(example, range(2000, 2300)))
    scored_df = score_toxicity(documents(spark, texts), model)
    assert_rows_equal(scored_df.select("doc_id", "predicted"), enumerate(labels))
    assert len(model.indexes) < 300


def test_detects_unseen_inflections_of_toxic_word(spark):
    # Generate synthetic inflections so that each word form appears only once.
    def make_text(number):
        word = f"grobnik{number}" if number % 3 == 0 else f"grobian{number}"
        return f"{generate_text(number, 20)} {word} {generate_text(-number, 20)}"

    labels_df = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    inflection_model = train_toxicity(
        documents(spark, list(map(make_text, range(600)))), labels_df
    )
    scored_df = score_toxicity(
        documents(spark, list(map(make_text, range(600, 690)))), inflection_model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(n, int(n % 3 == 0)) for n in range(90)],
    )


def test_stem_shares_feature_with_identical_word():
    def get_features(text):
        return set(extract_features(hash_words(text))[0])

    assert len(hash_words("ééééé 𝒜𝒜𝒜𝒜 a").stems) == 0
    assert (
        get_features("")
        < get_features("écoli")
        < get_features("écolier")
        < get_features("ÉCOLIERS")
    )
    assert get_features("écoles") & get_features("écoliers") == get_features("")


def test_training_is_deterministic_after_repartitioning(training, model):
    docs_df, labels_df = (df.repartition(5) for df in training)
    assert np.array_equal(
        train_toxicity(docs_df, labels_df, shard_bytes=150_000).weights, model.weights
    )


def test_sampling_selects_ids_with_smallest_hashes(training):
    docs_df, labels_df = training
    sample_df = sample_labelled_documents(
        docs_df, labels_df, col("toxic") == 1, 50, "doc_id", "text"
    )
    expected_df = docs_df.select("doc_id").orderBy(xxhash64("doc_id")).limit(50)
    assert_rows_equal(sample_df.select("id"), collect_rows(expected_df))


def test_scores_every_edge_case_row(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "score", "Predicted"
    )
    scores = collect_rows(
        score_toxicity(docs_df, model).select("score", "predicted", "_result")
    )
    assert len(scores) == len(texts) and scores[0] == scores[1] == scores[2]
    assert all(0 <= score < 0.3 and rest == [0, "clash"] for score, *rest in scores)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [generate_text(1, 50_000) + suffix for suffix in ("", " grobnik" * 900)]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert_rows_equal(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_model_trained_on_empty_tables_predicts_non_toxic(spark):
    untrained_model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        0.04
        < score_toxicity(documents(spark, ["a"]), untrained_model).first().score
        < 0.06
    )
    assert_rows_equal(score_toxicity(documents(spark, []), untrained_model), [])


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, supplied_dir, tmp_path
):
    labels_df = queries.read_table(spark, supplied_dir, "labels")
    result_df = queries.toxicity_scores(spark, supplied_dir)
    assert (
        format_schema(result_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    scores = collect_rows(result_df)
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, held_out, _, _ in scores
    )
    true_labels = dict(collect_rows(labels_df.select("doc_id", "toxic")))
    outcomes = [
        (true_labels[i], predicted)
        for i, held_out, _, predicted in scores
        if held_out and i in true_labels
    ]
    assert (
        outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count((0, 1)) <= 1
    )

    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{supplied_dir}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scores)
