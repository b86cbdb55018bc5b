"""Test text statistics against a brute-force reference, and test quality rule learning."""

import random
import re
from collections import Counter
from itertools import pairwise
from unicodedata import category

from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, shiftleft, xxhash64

from tagmill.llm import queries
from tagmill.llm.decision_list import Condition, Rule, first_match, learn_decision_list
from tagmill.llm.quality import COUNT_COLUMNS, apply_quality_rules, learn_quality_rules
from tagmill.llm.words import WORD
from tests.helpers import (
    assert_rows_equal,
    format_schema,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(category(character) == "Lu" for character in text),
        sum(a == b for a, b in pairwise(words)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    fragments = ["a ", "b ", "a\n", "ab ", " "]
    repetitive_texts = [
        "".join(random.Random(n).choices(fragments, k=n)) for n in range(120)
    ]
    boundary_texts = [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        f"{generate_text(2, 150_000)} {generate_text(2, 9)}",
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts), "n_words", "kept"), []
    )
    expected = [
        (n, *counts, not counts[-1])
        for n, counts in enumerate(map(plain_counts, texts))
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )


def test_ngram_sort_key_collisions_are_not_counted_as_repeats(spark):
    ngram_hash = xxhash64(*map(lit, "abcd"), col("id").cast("string"))
    by_sort_key = spark.range(500_000).groupBy(shiftleft(ngram_hash, 31))
    suffixes_df = by_sort_key.agg(F.min("id").alias("one"), F.max("id").alias("other"))
    collision = suffixes_df.where("one != other").first()
    text = f"a b c d {collision.one} a b c d {collision.other} a b c d {collision.one}"
    assert (
        apply_quality_rules(documents(spark, [text]), []).first().n_repeat_words == 10
    )


def test_learns_conjunction_and_second_rule_from_noisy_labels(spark):
    def generate_examples(seed, noise):
        rng = random.Random(seed)
        points = [tuple(rng.random() for _ in range(3)) for _ in range(3000)]
        rows = []
        for index, (x, y, z) in enumerate(points):
            is_positive = x > 0.5 and y <= 0.4 or x <= 0.1
            rows.append(
                ((x, y, z), is_positive != (rng.random() < noise), index % 3 == 0)
            )
        stats_field = "statistics struct<x: double, y: double, z: double>"
        return spark.createDataFrame(
            rows, f"{stats_field}, positive boolean, held_back boolean"
        )

    rules = learn_decision_list(generate_examples(1, noise=0.03).cache())
    is_misclassified = first_match(rules, col("statistics")).isNotNull() != col(
        "positive"
    )
    assert generate_examples(2, noise=0).where(is_misclassified).count() < 60
    assert 2 <= len(rules) <= 4 and max(len(rule.conditions) for rule in rules) >= 2


def test_prefers_wide_margin_over_covering_one_more_example(spark):
    points = [(n / 1000, False) for n in range(60)] + [(0.07, True)] + [(0.9, True)] * 9
    schema = "statistics struct<x: double>, positive boolean, held_back boolean"
    examples_df = spark.createDataFrame(
        [((x,), is_positive, False) for x, is_positive in points], schema
    )
    assert list(map(str, learn_decision_list(examples_df))) == ["x > 0.5"]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition(name, True, 0.5),))
        for name in ("symbols_per_word", "capital_share")
    ]
    texts = [
        generate_text(1),
        generate_text(1).upper(),
        *[generate_text(1).upper().replace(" ", "# ")] * 2,
    ]
    result_df = apply_quality_rules(documents(spark, texts, ids=[None, 1, 2, 2]), rules)
    rejected = [
        (1, "capital_share > 0.5", False),
        *[(2, "symbols_per_word > 0.5", False)] * 2,
    ]
    assert_rows_equal(
        result_df.select("doc_id", "rule", "kept"), [(None, None, True), *rejected]
    )


def test_quality_filter_tokenizes_once_without_python_udfs_or_shuffles(
    spark, supplied_dir
):
    docs_df = queries.read_table(spark, supplied_dir, "documents")
    plan = get_physical_plan(
        apply_quality_rules(docs_df, []).where("kept AND n_words < 99")
    )
    assert plan.count(f"{WORD}, 0)") == 1
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_learns_no_rules_without_both_label_classes(spark):
    single_class_df = spark.createDataFrame(
        [(0, 1), (0, 1), (1, None), (None, 0)], LABELS_SCHEMA
    )
    assert learn_quality_rules(documents(spark, EDGE_CASE_TEXTS), single_class_df) == []
    assert (
        learn_quality_rules(
            documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
        )
        == []
    )
    assert_rows_equal(apply_quality_rules(documents(spark, []), []), [])


def test_learned_rules_are_accurate_on_held_out_rows(spark, supplied_dir):
    docs_df, labels_df = (
        queries.read_table(spark, supplied_dir, n) for n in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    result_df = apply_quality_rules(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(result_df.where("n_words >= 10").select("quality", isnull("rule")))
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )
    assert result_df.where("quality = 0 AND kept").isEmpty()


def test_query_counts_match_brute_force(spark, supplied_dir):
    docs = collect_rows(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    counts_by_doc = {doc_id: plain_counts(text) for doc_id, text in docs}
    result_df = queries.quality_rules(spark, supplied_dir)
    assert format_schema(result_df) == (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, rule string"
    )
    expected = [
        (doc_id, *counts[:5], counts[-1]) for doc_id, counts in counts_by_doc.items()
    ]
    assert_rows_equal(result_df.drop("kept", "rule"), expected)
