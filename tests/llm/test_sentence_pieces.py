"""Test encoding and decoding against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tagmill.llm import queries, sentence_pieces
from tagmill.llm.sentence_pieces import (
    Decoder,
    Encoder,
    LibraryMismatch,
    decode_pieces,
    encode_pieces,
)
from tests.helpers import assert_rows_equal, format_schema, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MODEL_PATH = queries.sentencepiece_model_path()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER, DECODER = (cls(Path(MODEL_PATH).read_bytes()) for cls in (Encoder, Decoder))


@settings(max_examples=500)
@given(st.lists(st.text() | st.text(" ▁\r\n;-=aehnt1", max_size=80), min_size=1))
def test_encoding_matches_library(texts):
    assert ENCODER.encode(texts).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_consecutive_spaces_merge_left_to_right_on_score_ties():
    texts = [f"{affix}{' ' * n}{affix}" for n in range(70) for affix in ("", "the")]
    assert ENCODER.encode(texts).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@settings(max_examples=500)
@example([197, 1, 131])
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 35, 28705])
    )
)
def test_decoding_matches_library(ids):
    assert DECODER.decode(np.array(ids, np.int32)) == REFERENCE_TOKENIZER.decode(ids)


@pytest.mark.parametrize("ids", [[-1], [32_000], [np.nan]])
def test_rejects_out_of_vocabulary_ids(ids):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        DECODER.decode(np.array(ids))


def test_detects_incorrect_merge_when_full_text_check_is_skipped(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda symbols, _: list(symbols)
    )
    with pytest.raises(LibraryMismatch):
        Encoder(Path(MODEL_PATH).read_bytes()).encode(["", "the"], check_every=2)


@pytest.mark.parametrize("step", ["encoding", "round trip", "decoding"])
def test_detects_mismatch_in_any_row_of_batch(spark, monkeypatch, step):
    def corrupt(text):
        # Inject a fault to simulate a tokenizer bug.
        return text.replace("lazy", "busy")

    original_cut = Encoder._cut
    original_spell = Decoder._spell
    if step == "encoding":
        monkeypatch.setattr(
            Encoder,
            "_cut",
            lambda self, texts: original_cut(self, [*map(corrupt, texts)]),
        )
    else:
        monkeypatch.setattr(
            Decoder, "_spell", lambda self, ids: corrupt(original_spell(self, ids))
        )
    # Run the task function in this process so that the monkeypatch applies.
    monkeypatch.setattr(sentence_pieces, "_add_columns", lambda *args: args[3]())
    texts = ["a dog", "a lazy dog", "a cat"]
    docs_df = documents(spark, texts)
    with pytest.raises(LibraryMismatch):
        if step == "decoding":
            decode_pieces(docs_df, MODEL_PATH)(
                pa.array(REFERENCE_TOKENIZER.encode(texts))
            )
        else:
            encode_pieces(docs_df, MODEL_PATH, round_trip=step == "round trip")(
                pa.array(texts)
            )


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "ids", "decoded"
    )
    result_df = decode_pieces(encode_pieces(docs_df, MODEL_PATH), MODEL_PATH).select(
        "text", "ids", "decoded"
    )
    rows = collect_rows(result_df)
    assert [text for text, _, _ in rows] == texts
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            REFERENCE_TOKENIZER.encode(text or ""),
            (text or "").replace("▁", " "),
        )


def test_null_ids_and_empty_tables(spark):
    null_ids_df = spark.createDataFrame([(None,)], "ids array<int>")
    assert_rows_equal(decode_pieces(null_ids_df, MODEL_PATH), [(None, "")])
    assert_rows_equal(
        decode_pieces(encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH), []
    )


def test_query_digests_match_library(spark, supplied_dir):
    def compute_digests(text):
        ids = REFERENCE_TOKENIZER.encode(text)
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    docs = collect_rows(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in docs]
    result_df = queries.sentencepiece_digests(spark, supplied_dir)
    assert format_schema(result_df) == (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert_rows_equal(result_df, expected)
