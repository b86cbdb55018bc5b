"""Helpers for building small synthetic test corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ke", "li", "mo", "nu", "pé", "ra", "so", "tü", "vi", "wa", "zo"]
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "st")]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree",
    "ÉCOLE İstanbul ǅ straße no\xa0break wide\u2003space \x1c \x85 \x00",
    "😀 𝒜 字字字 ▁ ▁▁x <s> </s> <unk> \ufffd",
    "a a a a a a a a a a a a",
    "line one\nline one\n\n \n \nline one\r\nline two\nline one",
    " #*$%&|<> lead and trail ",
    "x" * 70_000,
]


def generate_text(seed, n_words=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame, defaulting to sequential IDs from 0 and a single source."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "_result", "a.b c"))
    )
