"""Record linkage between book ids: duplicate books and books in a series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    left,
    length,
    struct,
    substring_index,
    when,
)

from tagmill.functions.strings import ascii_lower, collapse_whitespace
from tagmill.operators.graph import find_chain_roots, connected_components
from tagmill.operators.ranking import top_n_per_key
from tagmill.plans.catalog.books import HAS_ID, extract_book_records, get_current_books
from tagmill.sinks.scratch import materialize

_SEQUEL_PREFIX = "Sequel to "


def group_duplicate_books(files: DataFrame) -> DataFrame:
    """Return each book id with the smallest id and the size of its duplicate group.

    Ids are linked if any of their records, historical or current, match on first author and title
    after normalizing case and whitespace. Groups are the connected components of these links.
    """
    match_key = struct(
        *[
            ascii_lower(collapse_whitespace(name)).alias(name)
            for name in ("author", "title")
        ]
    )
    has_match_key = expr("author IS NOT NULL AND title IS NOT NULL")
    records = extract_book_records(files, "author", "title").filter(HAS_ID)
    listings = materialize(
        records.select(
            "book_id", when(has_match_key, match_key).alias("work")
        ).distinct(),
        "listings",
    )

    # Linking each id to one canonical id per match key connects them without generating all pairs.
    canonical_ids = (
        listings.filter("work IS NOT NULL")
        .groupBy("work")
        .agg(F.min("book_id").alias("right"), count("*").alias("id_count"))
        .filter("id_count > 1")
    )
    edges = listings.join(materialize(canonical_ids, "hubs"), "work").selectExpr(
        "book_id AS left", "right"
    )
    members = materialize(
        connected_components(edges.filter("left != right")), "members"
    )
    groups = members.groupBy("label").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    linked = members.join(materialize(groups, "groups"), "label")

    ids = listings.select("book_id").distinct()
    return ids.join(linked, expr("book_id = node"), "left").selectExpr(
        "book_id",
        "coalesce(first, book_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def _extract_predecessor_title(description: Column) -> Column:
    """Extract the title between a description's last sequel prefix and its trailing period."""
    suffix = substring_index(description, _SEQUEL_PREFIX, -1)
    is_sequel = description.contains(_SEQUEL_PREFIX) & description.endswith(".")
    return when(is_sequel, left(suffix, length(suffix) - 1))


def build_series_chains(files: DataFrame) -> DataFrame:
    """Return each current book in a series with its predecessor, the first book and its depth.

    A description ending in `Sequel to TITLE.` refers to another book by the same first author, with
    ties broken by smallest id. A chain that leads into a cycle has no first book.
    """
    books = get_current_books(files, "author", "title", "description")
    books = books.filter("author IS NOT NULL").select(
        "book_id",
        "author",
        collapse_whitespace("title").alias("title"),
        _extract_predecessor_title(collapse_whitespace("description")).alias(
            "earlier_title"
        ),
    )
    books = materialize(books, "series-books")

    # A book cannot be its own predecessor, so the second smallest id of a title may be needed.
    candidates = (
        top_n_per_key(
            books.filter("title IS NOT NULL"),
            ["author", "title"],
            ["book_id"],
            2,
            "choice",
        )
        .groupBy("author", col("title").alias("earlier_title"))
        .agg(
            F.min("book_id").alias("first_choice"),
            F.max("book_id").alias("second_choice"),
        )
    )
    sequels = (
        books.join(materialize(candidates, "candidates"), ["author", "earlier_title"])
        .selectExpr(
            "book_id",
            "IF(first_choice = book_id, second_choice, first_choice) AS parent",
        )
        .filter("parent != book_id")
    )
    endpoints = sequels.selectExpr(
        "stack(2, book_id, parent, parent, NULL) AS (node, parent)"
    )
    parent_links = endpoints.groupBy("node").agg(F.max("parent").alias("parent"))
    return find_chain_roots(parent_links).selectExpr(
        "node AS book_id",
        "parent AS predecessor_id",
        "root AS first_id",
        "CAST(steps AS int) AS series_depth",
    )
