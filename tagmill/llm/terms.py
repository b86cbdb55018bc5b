"""Vectorized tokenization and term hashing without per-term string allocation.

A *term* is a sequence of letters and digits, used for punctuation-insensitive matching. Its hash
is a polynomial of its code points (Karp and Rabin, 1987), which can be computed for any span from
two prefix sums. Hashing therefore takes a few array passes regardless of the number of terms.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@cache
def _term_character_mask() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def term_spans(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each term in `codepoints`."""
    is_term_char = np.zeros(len(codepoints) + 2, bool)
    is_term_char[1:-1] = _term_character_mask().take(codepoints)
    boundaries = np.flatnonzero(is_term_char[1:] != is_term_char[:-1])
    return boundaries[::2], boundaries[1::2]


def span_hashes(
    codepoints: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit hash of each `codepoints[start:end]` span."""
    prefix_sums = np.full(len(codepoints) + 1, _HASH_BASE, np.uint64)
    powers = prefix_sums.cumprod(out=prefix_sums)
    # The base is odd and thus invertible modulo 2**64. Dividing it out shifts spans to offset 0.
    shift_factors = powers[len(codepoints) - starts] * np.uint64(
        pow(_HASH_BASE_INVERSE, len(codepoints), 1 << 64)
    )
    prefix_sums[1:] *= codepoints
    prefix_sums.cumsum(out=prefix_sums)
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * shift_factors
    return (hashes ^ hashes >> 32) * _MIX_MULTIPLIER


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    return (first * _MIX_MULTIPLIER ^ second) * _MIX_MULTIPLIER
