"""Prepares a corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage. `sf_dir`
is the data directory, whose `documents` and `labels` tables are used to train the two filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tagmill.llm.mixing import mix_sources
from tagmill.llm.quality import apply_quality_rules, learn_quality_rules
from tagmill.llm.queries import (
    BIT_RADIUS,
    MIX_CONFIG,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    sentencepiece_model_path,
    read_documents,
    read_table,
)
from tagmill.llm.sentence_pieces import encode_pieces
from tagmill.llm.simhash import drop_near_duplicates
from tagmill.llm.toxicity import score_toxicity, train_toxicity
from tagmill.llm.words import null_to_empty, word_count
from tagmill.sinks.scratch import materialize


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct so operator output cannot overwrite it."""
    return docs.select("text", struct("*").alias("doc"))


def _filter_and_unnest(scored_docs: DataFrame, condition: Column) -> DataFrame:
    return scored_docs.filter(condition).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows classified as non-toxic, unchanged. Null text is treated as empty."""
    model = train_toxicity(*_read_documents_and_labels(spark, sf_dir))
    return _filter_and_unnest(
        score_toxicity(_nest_documents(docs), model, TOXICITY_THRESHOLD),
        col("predicted") == 0,
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base checks or learned rules, including null and empty texts."""
    rules = learn_quality_rules(*_read_documents_and_labels(spark, sf_dir))
    return _filter_and_unnest(
        apply_quality_rules(_nest_documents(docs), rules), col("kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near-duplicates, choosing the lowest id (nulls last)."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, BIT_RADIUS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources, emitting each row once per pass over its source that samples it.

    A null source counts as its own source. If a pass samples only some of a row's blocks, `text`
    and `n_chars` cover only the sampled words. Rows without words are never sampled.
    """
    sampled_docs = mix_sources(docs, word_count("text"), MIX_CONFIG).excerpts()
    return sampled_docs.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `ids` and `n_tokens`. Null or empty text yields no token ids.

    `is_lossless` indicates whether the ids decode back to the original text.
    """
    encoded = encode_pieces(docs, sentencepiece_model_path(), round_trip=True)
    return (
        encoded.withColumn("n_tokens", size("ids").cast("long"))
        .withColumn("is_lossless", null_to_empty("text") == col("decoded"))
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_copies),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
