"""Hashed word shingles of whole texts, computed over Arrow batches.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
White space is a single byte in UTF-8 and never part of another character, so
a batch's texts are cut into words on their joined bytes, without a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of _BASE modulo 2^64, which takes a word's place in the batch out of its hash.
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Texts are hashed in runs of about this many bytes, which bounds the memory of a batch.
RUN_BYTES = 4_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in the joined texts ``data``, and each text's first word.

    ``offsets`` has the texts' byte limits; the second result has one more
    entry than there are texts.
    """
    space = _IS_SPACE[data]
    word = ~space
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.ones(len(data), bool)
    after[:-1] = before[1:] | space[1:]
    starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.where(word, _BYTE_VALUE[data], np.uint64(0)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def text_shingles(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a null
    text, or one without words, has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(limits, limits[first] + RUN_BYTES, "right")) - 1)
        data, offsets = raw[limits[first] : limits[last]], limits[first : last + 1] - limits[first]
        hashes, at = word_hashes(data, offsets)
        full = max(0, len(hashes) - words + 1)
        sums = np.zeros(full, np.uint64)
        for k in range(words):
            sums = sums * _BASE + hashes[k : k + full]
        sums = mix(sums)
        for begin, end in zip(at[:-1], at[1:]):
            if end - begin >= words:
                yield np.unique(sums[begin : end - words + 1])
            elif end > begin:
                short = np.array([end - begin], np.uint64)
                for value in hashes[begin:end]:
                    short = mix(short * _BASE + value)
                yield short
            else:
                yield np.zeros(0, np.uint64)
        first = last
