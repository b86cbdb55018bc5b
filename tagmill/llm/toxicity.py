"""A toxicity classifier: logistic regression fitted by FTRL-proximal (McMahan et al., KDD 2013).

Features are hashed words, bigrams and skip-grams. Per-feature learning rates let the model learn
rare insults from a few examples, while the L1 penalty keeps nearly all other weights at exactly
zero. Only non-zero weights are collected and broadcast.

Long words also contribute *stems*: fixed-length prefixes hashed like standalone words. This lets
the model generalize to forms of an insult that are absent from the training data, in any language.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tagmill.llm.batches import map_texts
from tagmill.llm.columns import with_struct_fields
from tagmill.llm.examples import sample_labelled_documents
from tagmill.llm.terms import code_points, pair_hashes, span_hashes, term_spans
from tagmill.sinks.scratch import materialize_with_metric

# Use separate index ranges so that the far more numerous word pairs cannot collide with words.
_HASH_BITS = 21
_SPARE_BITS = 64 - _HASH_BITS
_PAIR_INDEX_OFFSET = 1 << _HASH_BITS
_INTERCEPT_INDEX = 2 << _HASH_BITS
N_FEATURES = _INTERCEPT_INDEX + 1

_STEM_LENGTHS = 5, 7
_MAX_SKIP_DISTANCE = 2
# Downweight pairs because they outnumber words and most occur only once.
_PAIR_VALUE = 0.25
# Scale down feature values beyond this length so long texts do not accumulate spurious matches.
_SHORT_TEXT_WORDS, _LENGTH_DAMPING = 100, 0.4
# The prior probability of toxicity is about 5%.
_PRIOR_LOG_ODDS = -3.0


class HashedWords(NamedTuple):
    """The hashes of a text's words, in order, and the feature indexes of their stems."""

    words: np.ndarray
    stems: np.ndarray


def hash_words(text: str) -> HashedWords:
    """Hash the words in `text` and their stems, ignoring case and punctuation."""
    codepoints = code_points(text.casefold())
    starts, ends = term_spans(codepoints)
    stem_starts = [starts[ends - starts > length] for length in _STEM_LENGTHS]
    stem_ends = map(np.add, stem_starts, _STEM_LENGTHS)
    hashes = span_hashes(
        codepoints,
        np.concatenate([starts, *stem_starts]),
        np.concatenate([ends, *stem_ends]),
    )
    word_hashes = hashes[: len(starts)].copy()
    stem_hashes = hashes[len(starts) :]
    return HashedWords(word_hashes, (stem_hashes >> _SPARE_BITS).astype(np.uint32))


def extract_features(hashed_words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and values of a text's sparse feature vector."""
    word_hashes = hashed_words.words
    index_arrays = [
        np.array([_INTERCEPT_INDEX], np.uint64),
        word_hashes >> _SPARE_BITS,
        hashed_words.stems,
    ]
    for gap in range(1, _MAX_SKIP_DISTANCE + 2):
        # Skip-grams share features across skip distances, but hash differently from bigrams.
        pairs = pair_hashes(word_hashes[:-gap] + np.uint64(gap > 1), word_hashes[gap:])
        index_arrays.append((pairs >> _SPARE_BITS) + _PAIR_INDEX_OFFSET)
    indexes, counts = np.unique(
        np.concatenate(index_arrays).astype(np.int32), return_counts=True
    )
    values = np.sqrt(counts, dtype=np.float32)
    values /= max(1, len(word_hashes) / _SHORT_TEXT_WORDS) ** _LENGTH_DAMPING
    indexes = indexes.astype(np.intp)
    values[indexes.searchsorted(_PAIR_INDEX_OFFSET) :] *= _PAIR_VALUE
    values[-1] = 1
    return indexes, values


def _predict_probability(weights: np.ndarray, values: np.ndarray) -> float:
    return (1 + math.tanh((_PRIOR_LOG_ODDS + float((weights * values).sum())) / 2)) / 2


def _float_pair_views(packed: np.ndarray) -> np.ndarray:
    """Return writable views of the first and second float32 in each 64-bit element."""
    return packed.view(np.float32).reshape(-1, 2).T


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-feature learning rate `alpha / (beta + norm of past gradients)`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 3.5
    l2: float = 0.01
    epochs: int = 5

    def _weights(self, linear_acc: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)

    def fit(self, examples: Sequence[tuple[HashedWords, bool]]) -> np.ndarray:
        """Train on labelled `hash_words` output for `epochs` passes and return all weights.

        Features are recomputed each epoch because they use several times the memory of the hashes.
        """
        # Pack each feature's linear accumulator and gradient norm so one memory access reads both.
        state = np.zeros(N_FEATURES, np.uint64)
        for _ in range(self.epochs):
            for hashed_words, label in examples:
                indexes, values = extract_features(hashed_words)
                active_state = state.take(indexes)
                linear_acc, grad_norm = _float_pair_views(active_state)
                weights = self._weights(linear_acc, grad_norm)
                gradient = (_predict_probability(weights, values) - label) * values
                new_grad_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
                linear_acc += (
                    gradient - (new_grad_norm - grad_norm) / self.alpha * weights
                )
                grad_norm[:] = new_grad_norm
                state[indexes] = active_state
        return self._weights(*_float_pair_views(state))


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding at most `N_FEATURES` non-zero weights and their feature indexes."""

    indexes: np.ndarray
    weights: np.ndarray


def _fit_shard(optimizer: Ftrl, shard: pa.Table) -> pa.Table:
    hashed_texts = (hash_words(text.as_py()) for text in shard["text"])
    examples = list(zip(hashed_texts, shard["positive"].to_pylist()))
    weights = optimizer.fit([examples[index] for index in np.argsort(shard["draw"])])
    indexes = np.union1d(np.flatnonzero(weights), [_INTERCEPT_INDEX])
    row_counts = np.full(len(indexes), len(shard))
    return pa.table({"index": indexes, "weight": weights[indexes], "rows": row_counts})


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    *,
    max_examples: int = 40_000,
    shard_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full texts of up to `max_examples` labelled ids, sampled by hash.

    Examples are hash-partitioned into shards of about `shard_bytes` of text. Executors fit the
    shards in parallel, and the weights are averaged by example count. Training is deterministic.

    Null ids and labels are excluded, and an id with multiple labels is toxic if any is positive.
    With no training examples, the model scores every text at about 0.05.
    """
    is_toxic = col(label_column).cast("int") == 1
    examples = sample_labelled_documents(
        docs, labels, is_toxic, max_examples, id_column, text_column
    ).distinct()
    examples, total_bytes = materialize_with_metric(
        examples, "examples", F.sum(octet_length("text"))
    )

    hashed_examples = examples.withColumn("draw", xxhash64("id", "text"))
    shards = hashed_examples.groupBy(pmod("draw", lit(total_bytes // shard_bytes + 1)))
    shard_weights = shards.applyInArrow(
        lambda shard: _fit_shard(optimizer, shard),
        "index long, weight float, rows long",
    )
    weighted_sum = F.sum(col("weight").cast("double") * col("rows"))
    sums = (
        shard_weights.groupBy("index")
        .agg(weighted_sum, F.sum("rows"))
        .toArrow()
        .sort_by("index")
    )
    indexes, totals, row_counts = (column.to_numpy() for column in sums.columns)
    # Every shard emits the intercept, so the maximum row count is the total number of examples.
    return ToxicityModel(
        indexes, (totals / row_counts.max(initial=1)).astype(np.float32)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0) to `docs`.

    Scores depend only on the text. Null, empty and wordless texts get the intercept-only score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.indexes, model.weights)
    )

    def create_scorer() -> Callable[[str], tuple[float, int]]:
        weights = np.zeros(N_FEATURES, np.float32)
        weights.put(*broadcast_model.value)

        def score_text(text: str) -> tuple[float, int]:
            indexes, values = extract_features(hash_words(text))
            score = _predict_probability(weights[indexes], values)
            return score, int(score >= threshold)

        return score_text

    return with_struct_fields(
        docs, map_texts(text_column, create_scorer, "score double, predicted int")
    )
