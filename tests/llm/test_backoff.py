"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import duckdb
import pytest

from tagmill.llm import queries, queries_sql
from tagmill.llm.backoff import StupidBackoff, score_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)

RANDOM_TEXTS = [
    " ".join(random.Random(n).choices("aaaabbcdefg", k=n)) for n in range(40)
]


def reference_scores(texts, order, corpus=None):
    counts = Counter()
    for words in map(split_words, texts if corpus is None else corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[start:] for start in range(n))))

    def count(ngram):
        return counts[tuple(ngram)] - (corpus is None)

    def score(ngram):
        if len(ngram) == 1:
            return max(count(ngram), 1) / max(count([]), 1)
        return (
            count(ngram) / count(ngram[:-1])
            if count(ngram) > 0
            else 0.4 * score(ngram[1:])
        )

    for words in map(split_words, texts):
        ngrams = (words[max(0, end - order) : end] for end in range(1, len(words) + 1))
        log_score = math.fsum(math.log(score(ngram)) for ngram in ngrams)
        yield len(words), log_score, (
            math.exp(-log_score / len(words)) if words else None
        )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference_across_blocks(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *RANDOM_TEXTS,
        *RANDOM_TEXTS[-2:],
        generate_text(1, 60_000),
    ]
    ids = [[None, 1, 1, n][n % 4] for n in range(len(texts))]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "id", "block", "n_words"
    )
    expected = [
        (doc_id, *scores) for doc_id, scores in zip(ids, reference_scores(texts, order))
    ]
    assert_rows_equal(
        score_documents(docs_df, StupidBackoff(order, block_words=50)), expected
    )


@pytest.mark.parametrize("corpus", [RANDOM_TEXTS[20:], []], ids=["babble", "empty"])
def test_scores_texts_against_separate_corpus(spark, corpus):
    texts = [*RANDOM_TEXTS[:22], "a unknown a b"]
    scored_df = score_documents(
        documents(spark, texts), corpus=documents(spark, corpus)
    )
    assert_rows_equal(
        scored_df,
        [(n, *scores) for n, scores in enumerate(reference_scores(texts, 3, corpus))],
    )


def test_handles_empty_table_and_null_text(spark):
    assert_rows_equal(score_documents(documents(spark, [])), [])
    assert_rows_equal(score_documents(documents(spark, [None])), [(0, 0, 0.0, None)])


def test_query_matches_reference_sql(spark, supplied_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{supplied_dir}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries_sql.TRIGRAM_BACKOFF_SCORES).fetchall()
    assert_rows_equal(queries.backoff_scores(spark, supplied_dir), expected)
