"""Words of whole text columns as numpy arrays, for functions that run inside Arrow tasks.

A word is a run of bytes other than space and the control characters 9 to 13, the class
``[^\\x20\\x09-\\x0D]+``. Working on the column's own UTF-8 buffer keeps the cost per word to a few vector
operations; nothing here depends on Spark beyond the Arrow batches it hands over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Rows are handled in slices of about this many bytes, so that the arrays stay small for any batch size.
SLICE_BYTES = 4 << 20

_STRETCH = 1 << 17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """The words of some rows: word ``w`` is ``data[start[w]:end[w]]``, row ``r`` has words ``first[r]:first[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array) -> Words:
    """Split every row of a string column into words."""
    data, offsets = text_buffer(column)
    return split_words(data, offsets)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    space = SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    start = np.flatnonzero(~space & edge[:-1])
    edge[1:-1] = space[1:]
    edge[offsets] = True
    end = np.flatnonzero(~space & edge[1:]) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE_BYTES`` of text each; a longer row comes alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
    out = []
    for base in (_MULTIPLIER, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, the same for equal bytes in any batch; the spans are in order."""
    hashes, first = np.empty(len(start), np.uint64), 0
    while first < len(start):  # stretches that fit a processor's cache
        after = max(first + 1, int(np.searchsorted(end, start[first] + _STRETCH, "right")))
        a, b = start[first], end[after - 1]
        powers, inverse = _powers(1 << max(16, int(b - a).bit_length()))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[a:b]] * powers[: b - a], out=sums[1:])
        begins, ends = start[first:after] - a, end[first:after] - a
        hashes[first:after] = mix((sums[ends] - sums[begins]) * inverse[begins] + (ends - begins).astype(np.uint64))
        first = after
    return hashes


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values, by the position of the first; the caller leaves out those over row ends."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total = (total + hashes[j : j + count]) * _MULTIPLIER
    return mix(total)


def gram_starts(words: Words, n: int) -> np.ndarray:
    """Positions of the words that begin ``n`` words of one row."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words.start)) + n <= last)
