"""Hashed word shingles of whole text columns, computed on arrays.

Words are stretches of bytes other than ASCII white space, with A-Z lower-cased.
A shingle is ``WORDS`` words in a row; a shorter text has its whole sequence of
words as its only shingle, and a text without words has none.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

WORDS = 5
BLOCK_BYTES = 1 << 20
LONG_WORD = 64
"""Longer words are hashed by digest: running sums modulo 2**64 give some long ones the same hash."""
BASE = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for every byte, A-Z like a-z; powers of BASE; powers of its inverse."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    size = BLOCK_BYTES + LONG_WORD + 1
    powers = [np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)))) for b in (BASE, pow(BASE, -1, 1 << 64))]
    return mix(lower + np.uint64(1)), *powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the n + 1 word offsets of the n texts.

    A word's hash is a difference of running sums of byte numbers times powers,
    brought back to the word's start, so no word is handled by itself, but for
    the few of more than ``LONG_WORD`` bytes.
    """
    base = offsets[0]
    data, edges = data[base:offsets[-1]], offsets - base
    inside = ~WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.zeros(len(starts), np.uint64)
    number, power, inverse = _tables()
    long = ends - starts > LONG_WORD
    for i in np.flatnonzero(long):
        word = data[starts[i]:ends[i]].tobytes().lower()  # bytes.lower touches A-Z alone
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    i = 0
    while i < len(starts):
        if long[i]:
            i += 1
            continue
        j = int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, side="right"))
        j = max(j, i + 1)
        if long[i:j].any():
            j = i + int(long[i:j].argmax())
        a, b = starts[i], ends[j - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(number[data[a:b]] * power[:b - a])))
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * inverse[starts[i:j] - a]
        i = j
    return mix(hashes), np.searchsorted(starts, edges)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, edges = word_hashes(data, offsets)
    factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += words[i:i + len(runs)] * factor
    runs = mix(runs)
    out = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            out.append(mix((words[a:b] * factors[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
