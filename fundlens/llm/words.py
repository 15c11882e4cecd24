"""Words of many texts at once, hashed column-wise.

A word is a longest run of bytes other than ASCII white space (blank, tab,
line feed, vertical tab, form feed, carriage return). All steps work on the
bytes of a whole Arrow array, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """hashes: one per word; first: the index of each text's first word, and
    the number of all words; start: where each word begins among the bytes
    of all texts (raw); ends: where each text begins there, and their length."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    ends: np.ndarray
    raw: np.ndarray


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    steps = np.full(count, np.uint64(base))
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Tables of powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = powers(self.base, 2 * count), powers(self.inverse, 2 * count)
        return self.up, self.down


_BYTES = Powers(_BASE)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts where the bytes so far pass the limit, so that
    working memory follows the longest text and not the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """The 64-bit hash of every word of every text; null counts as empty.
    fold_case: A-Z count as a-z. breaks: which of the 256 bytes end a word."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        none = np.zeros(len(texts) + 1, np.int64)
        return Words(np.zeros(0, np.uint64), none, none[:0], none, np.zeros(0, np.uint8))
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    space = breaks[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    cuts = ends[:-1][ends[:-1] < len(raw)]
    begins[cuts] = ~space[cuts]
    closes = ~space
    closes[:-1] &= space[1:]
    last = ends[1:][ends[1:] > 0] - 1
    closes[last] = ~space[last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _BYTES.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw] if fold_case else raw).astype(np.uint64) * up[: len(raw)] + up[: len(raw)], out=sums[1:])
    hashes = mixed((sums[stop] - sums[start]) * down[start])
    return Words(hashes, np.searchsorted(start, ends), start, ends, raw)


def hash_runs(hashes: np.ndarray, length: int, base: Powers) -> np.ndarray:
    """The hash of each run of so many consecutive words, by where it begins."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    up, down = base.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[: len(hashes) - length + 1])
