"""Spark expressions for whitespace tokenization and word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

# Words are delimited by ASCII whitespace and may include punctuation.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in `text` with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split `text` into an array of words, preserving order."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in `text`."""
    return size(words(text)).cast("long")
