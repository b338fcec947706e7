"""Tokenize texts and write them as packed matrices of token ids for training.

Each task packs the texts it has read, in blocks of bounded size: pieces go from the longest to
the shortest into the open row with the least room that still suffices, found in a segment
tree over the possible amounts of room. Nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starhouse.llm.words import in_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 1 << 22


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of base64 tokens and ranks; the id after the last rank ends a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class OpenRows:
    """Rows by the room they have left, with a segment tree that finds the least sufficient room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.tree[at] += change
            at //= 2

    def add(self, row: int, room: int) -> None:
        """Offer a row's room."""
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least `length`, and that room."""
        at = length + self.leaves
        while not self.tree[at]:
            while at & 1:  # a right child: nothing more below its parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.tree[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces in each row; no row holds more than `capacity` and no piece may."""
    rows, open_ = [], OpenRows(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, room = open_.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > length:
            open_.add(row, room - length)
    return rows


def pack_token_matrices(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Rows of a matrix of token ids, `capacity` wide, with what is needed to tell texts apart.

    row_id: unique. ids: little-endian unsigned 32-bit ids, the end-of-text id filling up the
    row. cumulative_lengths: 0 and where each piece ends, position_resets: where positions
    start from 0 again. doc_ids, pieces: what each piece is. A text is its tokens and one
    end-of-text id; a longer one than a row is cut into pieces, so that joining them gives the
    text back. A null or empty text is the end-of-text id alone. `docs` has doc_id and text."""
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def block(held: list[tuple], end: int, first: int) -> pa.RecordBatch:
        lengths = np.array([len(ids) for _, _, ids in held])
        columns: list[list] = [[] for _ in range(6)]
        for number, row in enumerate(best_fit_decreasing(lengths, capacity)):
            ids = np.full(capacity, end, "<u4")
            ends = np.concatenate([[0], np.cumsum(lengths[row])])
            ids[: ends[-1]] = np.concatenate([held[i][2] for i in row])
            for column, x in zip(columns, (first + number, ids.tobytes(), ends, ends[:-1], [held[i][0] for i in row], [held[i][1] for i in row])):
                column.append(x)
        kinds = pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), None, pa.list_(pa.int32())
        arrays = [pa.array(c, k or pa.list_(id_kind[0])) for c, k in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(arrays, ["row_id", "ids", "cumulative_lengths", "position_resets", "doc_ids", "pieces"])

    id_kind: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_tokenizer(tokenizer)
        end, held, size = encoding.n_vocab, [], 0
        next_row = TaskContext.get().partitionId() << 40
        for batch in in_slices(batches):
            id_kind[:] = [batch.column("doc_id").type]
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end).astype("<u4")
                held += [(doc, i, ids[a : a + capacity]) for i, a in enumerate(range(0, len(ids), capacity))]
                size += len(ids)
            if size >= BLOCK_TOKENS:
                yield (packed := block(held, end, next_row))
                next_row, held, size = next_row + packed.num_rows, [], 0
        if held:
            yield block(held, end, next_row)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row_id long, ids binary, cumulative_lengths array<int>, position_resets array<int>, doc_ids array<{kind}>, pieces array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def write_token_matrices(docs: DataFrame, tokenizer: str, path: str, capacity: int = 2048) -> None:
    """Write the packed rows as Parquet files to `path`, which must not exist."""
    pack_token_matrices(docs, tokenizer, capacity).write.parquet(path)
