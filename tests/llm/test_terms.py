"""Test term spans against a regular expression and term hashes against string equality."""

import re
import sys
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tagmill.llm.terms import code_points, pair_hashes, span_hashes, term_spans


def hash_terms(text):
    codepoints = code_points(text)
    return span_hashes(codepoints, *term_spans(codepoints))


def assert_spans(text):
    expected = [match.span() for match in re.finditer(r"[^\W_]+", text)]
    assert list(zip(*term_spans(code_points(text)))) == expected


@given(st.text())
def test_terms_are_alphanumeric_sequences(text):
    assert_spans(text)


def test_character_classification_matches_regex():
    assert_spans(
        "".join(chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000)
    )


@given(st.lists(st.text("abé𝒜 ", max_size=30), max_size=6))
def test_hashes_are_equal_iff_terms_are_equal(texts):
    pairs = {
        pair
        for text in texts
        for pair in zip(text.split(), hash_terms(text), strict=True)
    }
    assert (
        len(pairs)
        == len({term for term, _ in pairs})
        == len({term_hash for _, term_hash in pairs})
    )


def test_hash_high_bits_are_uniform_for_similar_terms_and_pairs():
    term_hashes = hash_terms(" ".join(map("".join, product("abcdefgh", repeat=6))))
    bigram_hashes = pair_hashes(
        np.repeat(term_hashes[:512], 512), np.tile(term_hashes[:512], 512)
    )
    n_buckets = 1 << 21
    for hashes in (term_hashes, bigram_hashes):
        expected_occupied = n_buckets * (1 - np.exp(-len(hashes) / n_buckets))
        assert len(np.unique(hashes)) == len(hashes)
        assert len(np.unique(hashes >> 43)) > 0.995 * expected_occupied
