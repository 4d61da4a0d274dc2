"""Words of whole Arrow batches, found and hashed without one Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes fold A-Z to lower case and are the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 2 << 20

GAP = np.zeros(256, dtype=bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
_LATIN = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?)'\"")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
EXACT_SEEDS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_SEEDS = EXACT_SEEDS[LOWER]
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts: ``data[starts[i]:ends[i]]`` is word i, and text j
    has the words ``bounds[j]`` to ``bounds[j + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's offset; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text
    is a batch of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # the worker may idle now


def find_words(column: pa.Array, between: np.ndarray = GAP) -> Words:
    """Runs of bytes that ``between`` doesn't mark, white space by default."""
    data, offsets = text_bytes(column)
    gap = between[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = True
    edge[1:] = gap
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] = gap
    edge[-1] = True
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~gap) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output's."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def follows_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the letter before each place is surely no white space: beyond ASCII, that
    ends in bytes of a two or three byte letter."""
    before, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    return ~GAP[before] & ((before < 128) | ((second != 0xC2) & ((third < 0xE1) | (third > 0xE3))))


def find_stretches(column: pa.Array) -> Words:
    """The texts cut before each run of white space that follows something else, and
    before a mark that ends a word: a word with the white space before it is one stretch."""
    data, offsets = text_bytes(column)
    gap = GAP[data]
    at = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
    cut = np.zeros(len(data) + 1, bool)
    cut[at[follows_word(data, at)]] = True
    cut[1:-1] |= _MARK[data[1:]] & _LATIN[data[:-1]]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    return Words(data, starts[:-1], starts[1:], np.searchsorted(starts, offsets))


def hash_words(words: Words, seeds: np.ndarray = FOLDED_SEEDS) -> np.ndarray:
    """A 64-bit hash of each word: differences of one running polynomial sum. With
    ``EXACT_SEEDS`` upper and lower case differ."""
    global _powers, _inverse
    n = len(words.data)
    if len(_powers) <= n:
        _powers = np.full(n + 1, _BASE, np.uint64)
        _inverse = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
        _powers[0] = _inverse[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverse, out=_inverse)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(seeds[words.data] * _powers[:n], out=sums[1:])
    found = (sums[words.ends] - sums[words.starts]) * _inverse[words.starts]
    return mix(found + (words.ends - words.starts).astype(np.uint64))


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words within a text, and each text's
    bounds among them. A shorter text that has words gives one shingle of all."""
    counts = np.diff(bounds)
    per_text = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], per_text)
    last = np.repeat(bounds[1:], per_text)
    rolled = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < last
        word = np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else 0, 0)
        rolled = mix(rolled * np.uint64(_BASE) + word.astype(np.uint64) + np.uint64(k))
    return rolled, out


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash comes first, and the number of the distinct hash of
    every element, both in order of first appearance."""
    codes, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first, codes
