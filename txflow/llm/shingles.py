"""Hashed word shingles of whole texts, computed by numpy over many texts at once.

A word is a run of characters other than the ASCII space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Shingles are 64-bit hashes, so
two different ones among n collide with a chance of about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from txflow.llm.common import mix64, text_slices

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = []


def _base_powers(n: int) -> list[np.ndarray]:
    """The hash base and its inverse modulo 2^64, raised to 0 .. n."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(n, base, dtype=np.uint64)
            p[0] = 1
            _powers.append(np.cumprod(p, dtype=np.uint64))
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice of texts, and where each text's words start in
    them (one entry more than there are texts)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    edge = offsets[:-1][offsets[:-1] < n]
    first[edge] = word[edge]
    edge = offsets[1:][offsets[1:] > 0] - 1
    last[edge] = word[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _base_powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:n], dtype=np.uint64, out=total[1:])
    return mix64((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingles)`` for every text of a column. A text with fewer
    than ``words`` words has its whole word sequence as its only shingle; one
    without words has none."""
    for lo, hi, data, offsets in text_slices(column):
        hashes, at = word_hashes(data, offsets)
        count = max(0, len(hashes) - words + 1)
        grams = np.zeros(count, dtype=np.uint64)
        for j in range(words):
            grams += hashes[j : j + count] * _PLACE[j]
        grams = mix64(grams)
        for i in range(hi - lo):
            s, e = at[i], at[i + 1]
            if e - s >= words:
                yield lo + i, np.unique(grams[s : e - words + 1])
            elif e > s:
                whole = (hashes[s:e] * _PLACE[: e - s]).sum(dtype=np.uint64, keepdims=True)
                yield lo + i, mix64(whole + _PLACE[words + (e - s)])
            else:
                yield lo + i, np.zeros(0, np.uint64)
