"""Predefined queries for the corpus operators. Each takes `(spark, data_dir)` and returns rows.

The data directory contains `documents`, `labels`, `embeddings`, `conversations` and `pages`, each
as `<name>.parquet`. The settings here are the production values, shared with the corpus pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, spark_partition_id

from tagmill.llm.backoff import score_documents
from tagmill.llm.chat import rotate_perspectives
from tagmill.llm.embedding_dedup import LshSearch, find_near_duplicate_vectors
from tagmill.llm.licenses import scan_licenses
from tagmill.llm.mixing import MixConfig, mix_sources
from tagmill.llm.quality import apply_quality_rules, learn_quality_rules
from tagmill.llm.sentence_pieces import encode_pieces
from tagmill.llm.simhash import near_duplicate_groups
from tagmill.llm.toxicity import score_toxicity, train_toxicity
from tagmill.llm.urls import UrlRule, classify_urls
from tagmill.llm.words import word_count

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, BIT_RADIUS = 4, 4
MIX_CONFIG = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning only if there are too few input splits to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    splits = docs.select(spark_partition_id()).distinct()
    needs_repartition = len(docs.inputFiles()) < cores and splits.count() < cores
    return docs.repartition(cores) if needs_repartition else docs


def sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the 32,000-piece model in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def _is_held_out() -> Column:
    """Flag the 25% of ids held out from training to evaluate the toxicity model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at cosine similarity >= 0.93."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        vectors, LshSearch(threshold=0.93), within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learned rule rejecting it."""
    docs = read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    counts = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(docs, rules).select(
        "doc_id", *counts, "base_failed", "kept", "rule"
    )


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    model_path = sentencepiece_model_path()
    return encode_pieces(docs, model_path, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a stupid-backoff language model built from the whole corpus."""
    return score_documents(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices in each document."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "license", "similarity", "matches")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example from each speaker's perspective for every conversation."""
    perspectives = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return perspectives.withColumn("n_turns", size("messages")).drop("messages")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document."""
    docs = read_documents(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    usage = mix_sources(doc_sizes, col("size"), MIX_CONFIG).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_documents(spark, data_dir)
    return near_duplicate_groups(docs, SHINGLE_WORDS, BIT_RADIUS)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL and return the verdict with the matching rule or terms."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "terms", "term_weight"
    )
