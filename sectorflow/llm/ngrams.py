"""Hashed character n-grams and words of a text as numpy arrays of bucket numbers."""

from __future__ import annotations

import numpy as np

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _buckets(hashes: np.ndarray, size: int, salt: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(salt)) * _PRIME
    return ((mixed ^ (mixed >> np.uint64(29))) * _PRIME >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)


def char_ngrams(codes: np.ndarray, lengths: tuple[int, ...], size: int) -> np.ndarray:
    """Bucket of each character n-gram of the given ascending ``lengths``; ``size`` is a power of two."""
    found, hashes = [], codes
    for n in range(1, max(lengths) + 1):
        if n > 1:
            hashes = hashes[:-1] * _PRIME + codes[n - 1:]
        if n in lengths and len(hashes):
            found.append(_buckets(hashes, size, n))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def words(codes: np.ndarray, size: int) -> np.ndarray:
    """Bucket of each run of characters above the blank."""
    inside = np.concatenate([[False], codes > 32, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return np.empty(0, np.int64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _PRIME))
    return _buckets(np.add.reduceat(codes[inside[1:-1]] * power[place], np.cumsum(lengths) - lengths), size, 77)
