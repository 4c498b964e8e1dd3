"""Hashed words and word shingles of UTF-8 texts, computed with whole-array arithmetic."""

from __future__ import annotations

import functools

import numpy as np

#: Texts are hashed in pieces of about this many bytes, cut at white space.
PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def spread(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * STEP
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return np.cumprod(np.full(size, BASE)), np.cumprod(np.full(size, inverse))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word (between ASCII white space), A to Z lower-cased, in order."""
    found, at = [], 0
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        data = np.frombuffer(text[at:end].lower() + b" ", np.uint8)
        at = end
        word = (data != 32) & ((data < 9) | (data > 13))
        borders = np.flatnonzero(word[1:] != word[:-1]) + 1
        if word[0]:
            borders = np.concatenate([[0], borders])
        if not len(borders):
            continue
        starts, ends = borders[::2], borders[1::2]
        up, down = _powers(1 << int(len(data)).bit_length())
        sums = np.cumsum((data + np.uint64(1)) * up[: len(data)])
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        found.append(spread((sums[ends - 1] - before) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle as a whole."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    joined = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        joined = spread(joined * BASE + words[k : len(words) - width + 1 + k])
    return np.unique(joined)
