"""Test the corpus pipeline with injected toxic, low-quality and duplicate documents."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tagmill.llm.queries import sentencepiece_model_path, read_table
from tagmill.sinks.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

CLEAN_TEXTS = [generate_text(n, 300) for n in range(120)]
# Synthetic toxic and low-quality texts.
TOXIC_TEXTS = [
    f"{generate_text(n, 150)} grobnik grobnik {generate_text(-n, 150)}"
    for n in range(200, 240)
]
LOW_QUALITY_TEXTS = [generate_text(n, 300).replace(" ", "$$ ") for n in range(300, 340)]
DUPLICATE_TEXTS = [
    *CLEAN_TEXTS[:10],
    *(text.replace(" ", "\n") for text in CLEAN_TEXTS[10:20]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with labels for every other document and return its directory."""
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + TOXIC_TEXTS + LOW_QUALITY_TEXTS + DUPLICATE_TEXTS
    docs_df = documents(spark, texts, sources=["a", "b", None] * len(texts))
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels = [
        (n, int(text not in LOW_QUALITY_TEXTS), int(text in TOXIC_TEXTS))
        for n, text in enumerate(texts)
    ]
    labels_df = spark.createDataFrame(
        labels[::2], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_filter_removes_only_its_target_documents(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    expected_by_stage = [
        CLEAN_TEXTS + LOW_QUALITY_TEXTS + DUPLICATE_TEXTS,
        CLEAN_TEXTS + DUPLICATE_TEXTS,
        CLEAN_TEXTS,
    ]
    for (name, stage), texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert_rows_equal(docs_df.select("text"), [(text,) for text in texts])
    assert_rows_equal(docs_df.select("doc_id"), [(n,) for n in range(len(CLEAN_TEXTS))])


def test_pipeline_mixes_and_tokenizes_clean_documents(spark, folder):
    tokenizer = SentencePieceProcessor(model_file=sentencepiece_model_path())
    word_counts = Counter()
    rows = corpus_pipeline.run(spark, folder).collect()
    for row in rows:
        text = tokenizer.decode(row.ids)
        assert row.is_lossless and text in CLEAN_TEXTS[row.doc_id]
        assert (row.n_chars, row.n_tokens) == (len(text), len(row.ids))
        word_counts[row.source] += len(text.split())
    assert word_counts == {"a": 24_000, "b": 10_000, None: 20_000}
    assert max(Counter(row.doc_id for row in rows).values()) == 2


@pytest.mark.parametrize("number, n_rows", [*enumerate([6, 4, 4, 8, 6])])
def test_stages_handle_edge_case_rows_extra_columns_and_empty_tables(
    spark, folder, number, n_rows
):
    texts = [
        None,
        "",
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1],
        generate_text(-1, 60_000),
    ]
    docs_df = documents(
        spark, texts, ids=[1, 2, 3, 3, None, 4], sources=["a"] * 5 + [None]
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "predicted", "kept", "rule", "doc", "size", "taken", "ids"
    )
    name, stage = corpus_pipeline.STAGES[number]
    result_df = materialize(stage(spark, docs_df, folder), name)
    assert_rows_equal(
        result_df.select("score", "kept", "doc", "size"), [("clash",) * 4] * n_rows
    )
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes
    assert_rows_equal(stage(spark, docs_df.limit(0), folder), [])
