"""Pack token pieces into as few fixed-size sequences as possible.

Only the histogram of lengths matters for the plan, and it has at most as many entries as a
sequence has tokens. The plan solves the configuration linear program over it: which fillings
of a sequence to use, and how often. Multiplicative weights make lengths that lag behind more
valuable; the most valuable filling under the current weights is found by a knapsack dynamic
program. Fillings are used a whole number of times; what rounding leaves over is packed one
sequence at a time, the longest piece first and the rest filled as tightly as possible. Where
short pieces are scarce, plain best fit may need fewer sequences; then its plan is taken.

Spark then gives every piece its rank among those of its length, and the plan says where
that rank goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.frames import stored, with_results
from starhouse.llm.tokens import word_tokenizer
from starhouse.llm.words import in_slices

SALTS = 64
ROUNDS = 1500


def _best_filling(values: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths, with repeats, of the most valuable filling; values[i] is that of length i + 1."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        sums = values[:room] + best[room - 1 :: -1][:room]
        last[room] = k = int(sums.argmax())
        best[room] = sums[k]
    found: dict[int, int] = {}
    while capacity and best[capacity] > 0:
        length = int(last[capacity]) + 1
        found[length] = found.get(length, 0) + 1
        capacity -= length
    return found


def _fractional(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], float]]:
    """Fillings and how often to use each, from the linear program."""
    total, covered, used = counts[1:].astype(float), np.zeros(capacity), []
    lengths = np.arange(1, capacity + 1) / capacity
    for _ in range(ROUNDS):
        open_ = covered < total - 1
        if not open_.any():
            break
        share = covered / np.maximum(total, 1)
        values = np.where(open_, lengths * np.exp(0.2 * (share[open_].mean() - share)), -1.0)
        filling = _best_filling(values, capacity)
        at, copies = np.array([n - 1 for n in filling]), np.array(list(filling.values()))
        left = ((total - covered)[at] / copies).min()
        times = min(left, max(left / 4, (total[at] / copies).min() / 8))
        covered[at] += times * copies
        used.append((filling, times))
    return used


def _tightest(lengths: list[int], counts: np.ndarray, room: int) -> dict[int, int]:
    """Pieces that fill `room` as far as those left allow, by sums that can be reached."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        copies, size = min(int(counts[length]), room // length), 1
        while copies > 0:
            size = min(size, copies)
            steps.append((length, size, reach))
            reach |= (reach << (length * size)) & mask
            copies -= size
            size *= 2
        if reach >> room & 1:
            break
    at, found = reach.bit_length() - 1, {}
    for length, size, before in reversed(steps):
        if not before >> at & 1:
            found[length] = found.get(length, 0) + size
            at -= length * size
    return found


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit from the longest length down, for all pieces of a length and all equal sequences at once."""
    open_: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[length]), length
        while left:
            while room < capacity and not open_[room]:
                room += 1
            filling, times = open_[room].pop() if open_[room] else ({}, left)
            copies = min(left, room // length)
            used = min(times, left // copies)
            if used < times and filling:
                open_[room].append((filling, times - used))
            open_[room - copies * length].append((filling | {length: copies}, used))
            left -= copies * used
    return [group for groups in open_ for group in groups]


def plan_fillings(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """How to pack counts[n] pieces of each length n: fillings {length: copies} and how often each."""
    return min(_from_program(counts, capacity), _best_fit(counts, capacity), key=lambda plan: sum(times for _, times in plan))


def _from_program(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    left, plan = counts.copy(), []

    def use(filling: dict[int, int], times: int) -> None:
        plan.append((filling, times))
        for length, copies in filling.items():
            left[length] -= copies * times

    if left[capacity]:
        use({capacity: 1}, int(left[capacity]))
    if left.sum() > 4 * capacity:
        merged: dict[tuple, float] = {}
        for filling, times in _fractional(left, capacity):
            key = tuple(sorted(filling.items()))
            merged[key] = merged.get(key, 0) + times
        for key, times in merged.items():
            whole = min(int(times + 1e-9), *(int(left[n]) // k for n, k in key))
            if whole and sum(n * k for n, k in key) >= 0.995 * capacity:
                use(dict(key), whole)
    while len(lengths := np.flatnonzero(left)):
        longest = int(lengths[-1])
        left[longest] -= 1
        filling = _tightest(np.flatnonzero(left)[::-1].tolist(), left, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        use(filling, min(int(left[n]) // k for n, k in filling.items()))
    return plan


def _places(plan: list[tuple[dict[int, int], int]], capacity: int) -> list[np.ndarray]:
    """For each length: rows of first rank, copies in a sequence, first sequence, offset."""
    found: list[list] = [[] for _ in range(capacity + 1)]
    rank, sequence = np.zeros(capacity + 1, np.int64), 0
    for filling, times in plan:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            found[length].append((rank[length], copies, sequence, offset))
            rank[length] += copies * times
            offset += length * copies
        sequence += times
    return [np.array(x, np.int64).reshape(-1, 4) for x in found]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to `pieces`, which has a column `length` from 1 to `capacity`.

    Pieces of a sequence lie side by side from offset 0. Rows that agree in all columns are
    packed as separate pieces; an empty table stays empty; a null or other length is an error.
    Columns named like a result are replaced."""
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_salt", F.pmod(F.xxhash64(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]), F.lit(SALTS))))
    histogram = np.zeros((capacity + 1, SALTS), np.int64)
    for length, salt, n in pieces.groupBy("length", "_salt").count().collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece has length {length}; it must be from 1 to {capacity}")
        histogram[length, salt] = n
    before = np.cumsum(histogram, 1) - histogram
    places = pieces.sparkSession.sparkContext.broadcast((before, _places(plan_fillings(histogram.sum(1), capacity), capacity)))
    order = [F.col(c) for c, kind in pieces.dtypes if not kind.startswith("map") and c not in ("length", "_salt")] or [F.lit(0)]
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        before, places = places_of.value
        for batch in batches:
            length, salt, rank = (batch.column(n).to_numpy().astype(np.int64) for n in ("length", "_salt", "_rank"))
            rank = rank - 1 + before[length, salt]
            found = np.zeros((2, len(length)), np.int64)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                first, copies, sequence, offset = places[n][np.searchsorted(places[n][:, 0], rank[own], "right") - 1].T
                found[:, own] = sequence + (rank[own] - first) // copies, offset + (rank[own] - first) % copies * n
            yield batch, {"sequence_id": pa.array(found[0]), "offset": pa.array(found[1])}

    places_of = places
    return with_results(ranked, "sequence_id long, offset long", place, ("_salt", "_rank"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of each text and the id `end`, cut at `capacity`.

    `docs` has doc_id and text; a null or empty text is the id `end` alone. `tokenizer` is the
    path of a tokenizer file that exists on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        for batch in in_slices(batches):
            ids, first = encode(batch.column("text"))
            sizes = np.diff(first) + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            ids = np.insert(ids, first[1:], end).astype("<u4")
            at = first[row] + row + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")
