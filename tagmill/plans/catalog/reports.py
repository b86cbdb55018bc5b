"""Reports on the current catalog and on the differences between two loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bit_count,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    size,
    struct,
    year,
)

from tagmill.functions.casts import to_date, to_number
from tagmill.functions.fields import TEXT, each_child
from tagmill.functions.strings import ascii_lower
from tagmill.operators.ranking import top_n_per_key
from tagmill.plans.catalog.books import get_current_books

_COMPARED_COLUMNS = ("author", "title", "genre", "price", "publish_date", "description")


def diff_loads(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Return the books that are `only_old`, `only_new` or `changed`, listing any changed fields."""

    def build_snapshot(files: DataFrame, alias: str) -> DataFrame:
        books = get_current_books(files, *_COMPARED_COLUMNS)
        return books.select(
            "book_id", struct("file_id", *_COMPARED_COLUMNS).alias(alias)
        )

    changed_fields = [
        expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in _COMPARED_COLUMNS
    ]
    # Both sides are already partitioned by book_id, so the join adds no shuffle.
    return (
        build_snapshot(old_files, "old")
        .join(build_snapshot(new_files, "new"), "book_id", "full")
        .withColumn("differing", concat_ws(",", *changed_fields))
        .filter("old IS NULL OR new IS NULL OR differing != ''")
        .selectExpr(
            "book_id",
            "CASE WHEN new IS NULL THEN 'only_old' WHEN old IS NULL THEN 'only_new'"
            " ELSE 'changed' END AS change_kind",
            "IF(old IS NULL OR new IS NULL, NULL, differing) AS changed_fields",
            "old.file_id AS old_file_id",
            "new.file_id AS new_file_id",
        )
    )


def genre_rollup(files: DataFrame) -> DataFrame:
    """Roll up current book counts and prices by genre and year (level 0), genre (1) and total (2)."""
    books = get_current_books(files, "genre", "price", "publish_date").select(
        ascii_lower("genre").alias("genre"),
        year(to_date(col("publish_date"))).alias("publish_year"),
        to_number(col("price")).alias("price"),
    )
    totals = books.rollup("genre", "publish_year").agg(
        bit_count(grouping_id()).alias("rollup_level"),
        count("*").alias("book_count"),
        count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def top_authors(files: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top authors in each genre by current book count, crediting every co-author."""
    books = get_current_books(files, "genre", authors=each_child("author", TEXT))
    book_authors = books.filter("genre IS NOT NULL").select(
        ascii_lower("genre").alias("genre"),
        array_distinct(array_compact("authors")).alias("authors"),
    )
    totals = (
        book_authors.withColumn("author", explode("authors"))
        .groupBy("genre", "author")
        .agg(
            count("*").alias("book_count"),
            count_if(size("authors") > 1).alias("shared_count"),
        )
    )
    ranked = top_n_per_key(
        totals, ["genre"], [desc("book_count"), "author"], top_n, "author_rank"
    )
    return ranked.select("genre", "author_rank", "author", "book_count", "shared_count")
