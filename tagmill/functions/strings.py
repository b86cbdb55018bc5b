"""Locale-independent string functions that use ASCII case rules and XML whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, lit, regexp_replace, to_json, translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters in `text`."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase only the ASCII letters in `text`."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"[ \t\r\n]+", " ")


def to_sql_identifier(text: Column | str) -> Column:
    """Replace each run of characters outside `A-Za-z0-9` with one underscore, then uppercase."""
    return ascii_upper(regexp_replace(text, "[^A-Za-z0-9]+", "_"))


def json_string(text: Column) -> Column:
    """Encode `text` as a JSON value: a quoted string or `null`."""
    return btrim(to_json(array(text)), lit("[]"))
