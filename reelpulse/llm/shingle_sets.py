"""Sets of hashed word shingles."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A random number per byte; letters A-Z have that of their lower case.
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER, dtype=np.uint64))
    letters = np.flatnonzero(inside[1:-1])
    before = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(before, lengths)
    return _mixed(np.add.reduceat(_BYTES[data[letters]] * powers[places], before))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, or of the whole shorter text."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    found = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        found = found * _MULTIPLIER + hashes[i:i + len(found)]
    return np.unique(_mixed(found))


def intersection(a: np.ndarray, b: np.ndarray) -> int:
    """Common elements of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
