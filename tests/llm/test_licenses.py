"""Test license matching on synthetic texts against brute-force Dice scores for all spans."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagmill.llm import queries
from tagmill.llm.license_templates import default_templates
from tagmill.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(default_templates(), 0.85)
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
TOKEN_LISTS = st.lists(st.sampled_from("abc"), min_size=2, max_size=14)


def dice_coefficient(left, right):
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    return 2 * (a & b).total() / (a.total() + b.total())


@given(TOKEN_LISTS, TOKEN_LISTS, st.sampled_from([0.5, 0.8, 1.0]))
def test_length_pruning_preserves_best_span(words, template, threshold):
    spans = [words[start:end] for end in range(len(words) + 1) for start in range(end)]
    best_score = max(dice_coefficient(span, template) for span in spans)
    candidates = LicenseScanner([("x", " ".join(template))], threshold).candidates(
        " ".join(words)
    )
    assert max((c.similarity for c in candidates), default=0) == (
        best_score if best_score >= threshold else 0
    )
    assert all(
        c.similarity == dice_coefficient(words[c.start : c.end], template)
        for c in candidates
    )


def test_each_template_embedded_in_text_matches_only_its_own_license():
    for license_id, template in default_templates():
        [match] = SCANNER.scan(f"{generate_text(1)} {template} {generate_text(2)}")
        assert match[:2] == (license_id, 1)


def test_prefers_reworded_license_over_shorter_contained_license():
    text = dict(default_templates())["BSD-3-Clause"].replace(
        "the copyright holder", "Example Ltd"
    )
    [match] = SCANNER.scan(text.upper().replace("\n", "\n * "))
    assert match.license == "BSD-3-Clause" and 0.9 < match.similarity < 1


def test_returns_character_offsets_for_multiple_notices():
    text = "😀 İß — All Rights  Reserved; parts under the\nMIT licence."
    matched_texts = [text[match.start : match.end] for match in SCANNER.scan(text)]
    assert matched_texts == ["under the\nMIT licence", "All Rights  Reserved"]


def test_offsets_handle_multi_character_case_folding_at_match_boundaries():
    text = "ßß ﬁne Maß, ßß"
    [match] = LicenseScanner([("x", "FINE MASS")], 1).scan(text)
    assert text[match.start : match.end] == "ﬁne Maß"


def test_returns_no_matches_without_templates():
    assert LicenseScanner([], 0.85).scan("under the MIT License") == []


@pytest.mark.parametrize(
    "text", ["under the MIT campus", "all rights", "a driving license"]
)
def test_ignores_incidental_keyword_mentions(text):
    assert SCANNER.scan(text) == []


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(1, 200_000)} under the ISC License"] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "license", "matches"
    )
    scanned_df = scan_licenses(docs_df).selectExpr(
        "license", "similarity", "size(matches)"
    )
    assert_rows_equal(
        scanned_df, [(None, None, 0)] * len(EDGE_CASE_TEXTS) + [("ISC", 1.0, 1)] * 2
    )
    assert_rows_equal(scan_licenses(documents(spark, [])), [])


def test_custom_templates_break_ties_by_name(spark):
    templates = [
        ("second", "house rules apply"),
        ("first", "House rules apply"),
        ("void", ""),
    ]
    scanned_df = scan_licenses(documents(spark, ["our house rules apply"]), templates)
    assert_rows_equal(scanned_df.select("license"), [("first",)])


def test_query_detects_known_license_notices(spark, supplied_dir):
    docs = collect_rows(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    expected = {
        (doc_id, name)
        for doc_id, text in docs
        for notice, name in NOTICES.items()
        if notice in text
    }
    scanned_df = queries.license_scan(spark, supplied_dir)
    actual = set(
        collect_rows(scanned_df.selectExpr("doc_id", "explode(matches.license)"))
    )
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)
