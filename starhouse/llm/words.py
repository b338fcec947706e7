"""Words of whole texts as numpy arrays: where they lie and a 64-bit hash of each.

A word is a longest run of characters other than space and the controls 0x09 to 0x0D.
The functions work on the UTF-8 bytes of an Arrow string column without making a Python
string per word; the hash of a run of words is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: All ASCII characters other than letters and digits.
NOT_ALNUM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 4
_U64 = np.uint64


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ _U64(salt * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64), 1)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, `size` of each."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        found.append(np.multiply.accumulate(x))
    return found[0], found[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of `values[start:end]` for each span; equal spans hash alike wherever they lie."""
    power, inverse = _powers(1 << max(10, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts], 2)


class Words(NamedTuple):
    """Words of a column: text `i` has the words `first[i]` to `first[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        found = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(found):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + (1 << 19))))
            part = _BYTE[self.data[low : self.ends[to - 1]]]
            found[at:to] = span_hashes(part, self.starts[at:to] - low, self.ends[at:to] - low)
            at = to
        return found


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, between: np.ndarray = SPACE) -> Words:
    """The words of every text of a string column; none for a null. `between`: the bytes outside words."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[:-1][np.diff(at) > 0]  # a text's first byte starts a word, its last one ends it
    begins[edges] = inside[1:-1][edges]
    edges = edges[1:] - 1
    stops[edges] = inside[1:-1][edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into ones whose texts take about `size` bytes, whole rows each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
