"""Extracts book records for jobs that read catalog files without landing them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagmill.functions.fields import TEXT, Field, attribute, first
from tagmill.operators.ranking import latest
from tagmill.sources.deliveries import DELIVERY_ORDER
from tagmill.sources.feeds import CATALOG

BOOK_ORDER = (*DELIVERY_ORDER, CATALOG.position)
HAS_ID = "book_id != ''"


def book_fields(*children: str) -> dict[str, Field]:
    """Return fields for a book's id and the text of its first child with each given name."""
    return {
        "book_id": attribute("id"),
        **{name: first(name, TEXT) for name in children},
    }


def extract_book_records(
    files: DataFrame, *children: str, **fields: Field
) -> DataFrame:
    """Extract every book record from valid files, with its id, `children` text and `fields`."""
    all_fields = {**book_fields(*children), **fields}
    return CATALOG.records(files, **all_fields).select(*BOOK_ORDER, *all_fields)


def get_current_books(files: DataFrame, *children: str, **fields: Field) -> DataFrame:
    """Return the latest record for each non-empty book id."""
    return latest(
        extract_book_records(files, *children, **fields).filter(HAS_ID),
        ["book_id"],
        BOOK_ORDER,
    )
