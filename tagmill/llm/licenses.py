"""Detects licence notices by matching word bigrams against templates with the Dice coefficient.

A notice is usually a small part of its document, so every span of the text is a candidate. Bigrams
are treated as a multiset. A span with a bigrams and a template with b, sharing s, have coefficient
2s / (a + b), where s <= min(a, b). Reaching a threshold t therefore requires

    s >= b * t / (2 - t)    and    a <= b * (2 - t) / t.

These size bounds cheaply prune nearly all templates for a text, and then nearly all spans.
Words and bigrams are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tagmill.llm.batches import map_texts
from tagmill.llm.columns import with_struct_fields
from tagmill.llm.license_templates import default_templates
from tagmill.llm.terms import code_points, pair_hashes, span_hashes, term_spans

_RESULT_SCHEMA = (
    "license string, similarity double,"
    " matches array<struct<license: string, similarity: double, start: int, end: int>>"
)
# Maps British spellings to their American equivalents.
_SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense"}
# Prevents floating-point rounding from making the size bounds too strict.
_EPSILON = 1e-9
# Hash prefix length. A bigram is looked up only if its prefix matches that of a template bigram.
_PREFILTER_BITS = 20


class Match(NamedTuple):
    license: str
    similarity: float
    start: int
    end: int


def _hash_terms(text: str) -> np.ndarray:
    points = code_points(text.casefold())
    return span_hashes(points, *term_spans(points))


_HASHED_SPELLINGS = [_hash_terms(" ".join(pair)) for pair in _SPELLINGS.items()]


def normalized_bigrams(text: str) -> np.ndarray:
    """Return word bigram hashes after normalising case, punctuation and British spellings."""
    words = _hash_terms(text)
    for british, american in _HASHED_SPELLINGS:
        words[words == british] = american
    return pair_hashes(words[:-1], words[1:])


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each normalised word in the original text."""
    folded = text.casefold()
    starts, ends = term_spans(code_points(folded))
    if len(folded) == len(text):
        return starts, ends
    # Case folding expanded some characters (such as ß), so map the offsets back.
    folded_ends = np.fromiter(
        map(len, map(str.casefold, text)), np.intp, len(text)
    ).cumsum()
    return folded_ends.searchsorted(starts, "right"), folded_ends.searchsorted(ends) + 1


class _Template:
    def __init__(self, license_id: str, text: str, threshold: float) -> None:
        self.license_id = license_id
        self.threshold = threshold
        self.bigrams = Counter(normalized_bigrams(text).tolist())
        self.size = self.bigrams.total()
        self.least_shared = math.ceil(
            self.size * threshold / (2 - threshold) - _EPSILON
        )
        self.longest_span = math.floor(
            self.size * (2 - threshold) / threshold + _EPSILON
        )

    def spans(self, bigram_positions: dict[int, list[int]]) -> Iterator[Match]:
        """Yield the best span starting at each word, if it meets the similarity threshold."""
        # Multiset intersection: a bigram counts at most `count` times per span. An occurrence is
        # therefore ignored if the span also contains the one `count` occurrences earlier.
        hits = sorted(
            (position, prior)
            for bigram, count in self.bigrams.items()
            if bigram in bigram_positions
            for position, prior in zip(
                bigram_positions[bigram], [-1] * count + bigram_positions[bigram]
            )
        )
        positions, priors = np.array(hits).T
        ends = np.searchsorted(positions, positions + self.longest_span)
        for first in np.flatnonzero(
            ends - np.arange(len(positions)) >= self.least_shared
        ):
            start = int(positions[first])
            window = slice(first, ends[first])
            dice = (
                2
                * np.cumsum(priors[window] < start)
                / (positions[window] - start + 1 + self.size)
            )
            best = dice.argmax()
            if dice[best] >= self.threshold:
                yield Match(
                    self.license_id,
                    float(dice[best]),
                    start,
                    int(positions[first + best]) + 2,
                )


class LicenseScanner:
    """Matches texts against licence templates using an inverted index of bigrams."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float) -> None:
        self._holders: dict[int, list[_Template]] = {}
        for license_id, text in templates:
            template = _Template(license_id, text, threshold)
            for bigram in template.bigrams:
                self._holders.setdefault(bigram, []).append(template)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[np.fromiter(self._holders, np.uint64) >> (64 - _PREFILTER_BITS)] = (
            True
        )

    def candidates(self, text: str) -> list[Match]:
        """Return matching spans for all templates, with word offsets. Spans may overlap."""
        bigrams = normalized_bigrams(text)
        prefiltered = np.flatnonzero(self._sieve[bigrams >> (64 - _PREFILTER_BITS)])
        bigram_positions = defaultdict(list)
        shared_counts = Counter()
        for position, bigram in zip(
            prefiltered.tolist(), bigrams[prefiltered].tolist()
        ):
            if bigram in self._holders:
                bigram_positions[bigram].append(position)
        for bigram, positions in bigram_positions.items():
            for template in self._holders[bigram]:
                shared_counts[template] += min(len(positions), template.bigrams[bigram])
        eligible = [
            template
            for template, n in shared_counts.items()
            if n >= template.least_shared
        ]
        return [
            span for template in eligible for span in template.spans(bigram_positions)
        ]

    def scan(self, text: str) -> list[Match]:
        """Return the best non-overlapping matches in rank order, with character offsets."""
        spans = self.candidates(text)
        if not spans:
            return []
        spans.sort(
            key=lambda s: ((s.similarity - 0.5) * (s.start - s.end), s.start, s.license)
        )
        starts, ends = _word_spans(text)
        covered, matches = np.zeros(len(starts), bool), []
        for span in spans:
            if not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                start = int(starts[span.start])
                end = int(ends[span.end - 1])
                matches.append(span._replace(start=start, end=end))
        return matches

    def __call__(self, text: str) -> tuple[str | None, float | None, list[Match]]:
        matches = self.scan(text)
        return (
            (matches[0].license, matches[0].similarity, matches)
            if matches
            else (None, None, [])
        )


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.85,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `matches` to `docs`, along with the `license` and `similarity` of the best match.

    `templates` are (licence name, text) pairs, each with at least two words of text. A match has a
    licence, a similarity of at least `threshold`, and offsets such that `text[start:end]` is the
    notice. Overlaps are resolved by the highest `(similarity - 0.5) * word count`, so a full licence
    outranks a shorter one it contains. Ties are broken by start offset, then by name. The licence
    is null if nothing matches, including for null or empty text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_list = default_templates() if templates is None else list(templates)
    result = map_texts(
        text_column, lambda: LicenseScanner(template_list, threshold), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, result)
