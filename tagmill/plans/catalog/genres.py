"""Predicts genres from titles and descriptions with a multinomial naive Bayes model.

The model is a table of counts, so neither the vocabulary nor the set of genres has to fit
in the memory of one process.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tagmill.functions.clock import timestamp_literal
from tagmill.functions.strings import ascii_lower
from tagmill.plans.catalog.books import get_current_books
from tagmill.sinks.scratch import materialize

_SMOOTHING = 1.0


def _explode_words(books: DataFrame, key: str) -> DataFrame:
    text = lower(concat_ws(" ", "title", "description"))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return books.select(key, explode(words).alias("word"))


def _predict_genres(training: DataFrame, books: DataFrame) -> DataFrame:
    """Return `(book_id, predicted_genre)` for books with a word in the training vocabulary.

    A genre's score is split into a baseline, which treats all the book's words as unseen in that
    genre, and an adjustment for observed words. Only the sparse adjustment needs a join on words.
    """
    # In the cube, null-genre rows list the vocabulary and null-word rows hold per-genre totals.
    counts = materialize(
        _explode_words(training, "genre").cube("word", "genre").count(), "word-counts"
    )
    vocab_size = counts.filter("genre IS NULL").agg(count("word")).scalar()
    unseen_log_prob = log(_SMOOTHING / (col("count") + _SMOOTHING * vocab_size)).alias(
        "unseen"
    )
    priors = training.groupBy("genre").agg(log(count("*")).alias("prior"))
    baselines = (
        counts.filter("word IS NULL")
        .join(priors, "genre")
        .select("genre", "prior", unseen_log_prob)
    )

    # Each word has one row on one side of the join, and at most one row per book on the other.
    by_word = counts.groupBy("word").agg(
        collect_list(struct("genre", "count")).alias("genres")
    )
    term_freqs = (
        _explode_words(books, "book_id")
        .groupBy("book_id", "word")
        .agg(count("*").alias("times"))
    )
    adjustment = col("times") * log1p(col("count") / _SMOOTHING)
    matches = (
        term_freqs.join(materialize(by_word, "word-genres"), "word")
        .select("book_id", "times", inline("genres"))
        .groupBy("book_id", "genre")
        .agg(F.sum("times").alias("hits"), F.sum(adjustment).alias("bonus"))
        .withColumn("known_words", F.max("hits").over(Window.partitionBy("book_id")))
    )
    best_genre = expr(
        "max_by(genre, struct(prior + known_words * unseen + bonus, genre))"
    )
    return (
        matches.join(baselines, "genre")
        .groupBy("book_id")
        .agg(best_genre.alias("predicted_genre"))
    )


def impute_genres(files: DataFrame, train_before: date) -> DataFrame:
    """Return the given and predicted genre of each current book outside the training set.

    Training books have a genre and a current record that arrived before `train_before`. A book
    with no in-vocabulary words falls back to the most frequent training genre.
    """
    before_cutoff = col("arrived_at") < timestamp_literal(train_before)
    books = get_current_books(files, "genre", "title", "description").withColumns(
        {
            "genre": ascii_lower("genre"),
            "trains": before_cutoff & col("genre").isNotNull(),
        }
    )
    books = materialize(books, "genre-books")
    training = books.filter("trains")
    to_predict = books.filter("NOT trains")
    top_genre = (
        training.groupBy("genre")
        .count()
        .agg(expr("max_by(genre, struct(count, genre))"))
    )
    return to_predict.join(
        _predict_genres(training, to_predict), "book_id", "left"
    ).select(
        "book_id",
        col("genre").alias("given_genre"),
        coalesce("predicted_genre", top_genre.scalar()).alias("predicted_genre"),
    )
