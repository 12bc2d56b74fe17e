"""Hashed word shingles of texts, computed a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text that is hashed at once; one longer document is hashed alone.
BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240229)
#: A random number for each byte value, and an odd factor for each place in a text.
BYTE, FACTOR = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1), 0x9E3779B97F4A7C15
BYTE[65:91] = BYTE[97:123]
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit numbers, spread so that near numbers end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts that lie one after the other, and where each text's words begin."""
    text = np.zeros(len(data) + 1, bool)
    text[bounds] = True
    word = ~BLANK[data]
    before = np.concatenate([[False], word[:-1]]) & ~text[:-1]
    after = np.concatenate([word[1:], [False]]) & ~text[1:]
    begin, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    # a word's bytes by their place in the text, taken back to the word's start
    up, down = _powers(FACTOR, len(data) + 1), _powers(pow(FACTOR, -1, 1 << 64), len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[data] * up[:-1], dtype=np.uint64)])
    return mixed((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text.

    A to Z count as a to z; words are what blanks part. A text of fewer words has its whole
    sequence as one shingle, and one without words has none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BYTES, side="right")) - 1)
        hashes, at = _word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled = rolled * np.uint64(FACTOR) + hashes[k:k + len(rolled)]
        rolled = mixed(rolled)
        for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
            if j - i >= words:
                yield np.unique(rolled[i:j - words + 1])
            elif j > i:
                whole = np.uint64(j - i)
                for h in hashes[i:j]:
                    whole = np.multiply(whole, np.uint64(FACTOR), dtype=np.uint64) + h
                yield mixed(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)
        a = b
