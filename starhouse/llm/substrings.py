"""Remove passages that occur more than once in a corpus, exactly, at word level.

A window is a run of `window` consecutive words of one text. Every word covered by a window
that also starts anywhere else, in the same text or another, is removed; windows are judged
on the input, so all copies of a passage go, the first included.

1. Each window has an anchor, the smallest hash among its runs of half its length. Equal
   windows have equal anchors, so an anchor occurs at least as often as its windows. Every
   partition counts its anchors in a count-min sketch; the sketches are merged slice by slice
   and keep one bit a cell: more than one occurrence or not.
2. Only windows whose anchor may be repeated are grouped by a 128-bit key. The sketch never
   underestimates, so no repeated window is missed. Windows that prove to be alone are few;
   they are joined back to their text.
3. A last pass removes what the sketch holds repeated, without those windows.

The merged sketch has a fixed size, 2**`sketch_bits` bits, whatever the input. On more text
it lets more windows through to the exact grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import with_results
from starhouse.llm.words import Words, in_slices, mix, span_hashes, split_words

SLICE_BITS = 16
FLUSH = 1 << 22


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """`pick` (minimum or maximum) over each run of `width` values; shorter by `width` - 1."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def _windows(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' first words, the anchor of each, and the anchors by place of occurrence."""
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(hashes) < window:
        return none
    half = (window + 1) // 2
    at = np.arange(len(hashes) - half + 1)
    runs = span_hashes(hashes, at, at + half)
    per_window = window - half + 1
    anchors = _sliding(np.minimum, runs, per_window)
    at = at[: len(anchors)]
    whole = at + window <= words.first[words.text_of[at] + 1]
    inside = np.zeros(len(runs) + per_window - 1, np.uint64)
    inside[per_window - 1 : per_window - 1 + len(anchors)] = np.where(whole, anchors, 0)
    occurs = runs[_sliding(np.maximum, inside, per_window) == runs]
    return at[whole], anchors[whole], occurs


def _cells(anchors: np.ndarray, sketch_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in the two rows of the sketch."""
    shift = np.uint64(65 - sketch_bits)
    half = np.uint64(1 << (sketch_bits - 1))
    return anchors >> shift, (mix(anchors, 3) >> shift) + half


def _partial_sketches(window: int, sketch_bits: int):
    def flush(found: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        slices = cells >> np.uint64(SLICE_BITS)
        names, first = np.unique(slices, return_index=True)
        low = (cells & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint16)
        ends = [*first[1:], len(cells)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(names.astype(np.int32)),
                pa.array([low[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                pa.array([low[a:b][counts[a:b] > 1].tobytes() for a, b in zip(first, ends)], pa.binary()),
            ],
            ["part", "once", "twice"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in in_slices(batches):
            words = split_words(batch.column("text"))
            cells = _cells(_windows(words, words.hashes(), window)[2], sketch_bits)
            found += cells
            size += 2 * len(cells[0])
            if size > FLUSH:
                yield flush(found)
                found, size = [], 0
        if size:
            yield flush(found)

    return run


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partitions' slices; a cell counts none, one, or more."""
    seen: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, once, twice in zip(*(batch.column(n).to_pylist() for n in ("part", "once", "twice"))):
            counts = seen.setdefault(part, np.zeros(1 << SLICE_BITS, np.uint8))
            cells = np.frombuffer(once, np.uint16)
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[np.frombuffer(twice, np.uint16)] = 2
    if seen:
        bits = [np.packbits(x > 1, bitorder="little").tobytes() for x in seen.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])


def repeated_anchor_sketch(docs: DataFrame, window: int, sketch_bits: int) -> np.ndarray:
    """The merged sketch of all texts, 2**`sketch_bits` bits in all."""
    partial = docs.select("text").mapInArrow(_partial_sketches(window, sketch_bits), "part int, once binary, twice binary")
    merged = partial.repartition("part").mapInArrow(_merge_sketches, "part int, bits binary")
    sketch = np.zeros(1 << (sketch_bits - 3), np.uint8)
    size = 1 << (SLICE_BITS - 3)
    for part, bits in merged.toLocalIterator():
        sketch[part * size : (part + 1) * size] = np.frombuffer(bits, np.uint8)
    return sketch


def _suspects(words: Words, hashes: np.ndarray, window: int, sketch: np.ndarray) -> np.ndarray:
    """First words of the windows that the sketch holds repeated."""
    at, anchors, _ = _windows(words, hashes, window)
    bits = int(len(sketch) * 8).bit_length() - 1
    hit = np.ones(len(at), bool)
    for cells in _cells(anchors, bits):
        hit &= (sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return at[hit]


def _suspect_rows(window: int, sketch: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            at = _suspects(words, hashes, window, sketch.value)
            text = words.text_of[at]
            keys = span_hashes(hashes, at, at + window), span_hashes(mix(hashes, 5), at, at + window)
            ids = [batch.column(n).to_numpy()[text] for n in ("_text_a", "_text_b")]
            columns = [*(k.view(np.int64) for k in keys), *ids, at - words.first[text]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key_a", "key_b", "_text_a", "_text_b", "at"])

    return run


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data = np.concatenate([words.data, np.zeros(1, np.uint8)])
    kept = np.flatnonzero(keep)
    text = words.text_of[kept]
    followed = np.zeros(len(kept), bool)
    followed[:-1] = text[1:] == text[:-1]
    ends = words.ends[kept]
    data[ends[followed]] = 0x20
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    np.subtract.at(edge, ends + followed, 1)
    size = np.bincount(text, ends + followed - words.starts[kept], len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    out = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _removal(window: int, sketch: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for batch in in_slices(batches):
            words = split_words(batch.column("text"))
            repeated = np.zeros(len(words.starts) + 1, bool)
            repeated[_suspects(words, words.hashes(), window, sketch.value)] = True
            alone = batch.column("_alone")
            at = pa.compute.list_flatten(alone).to_numpy(zero_copy_only=False)
            repeated[words.first[pa.compute.list_parent_indices(alone).to_numpy()] + at] = False
            starts = np.flatnonzero(repeated)
            edge = np.zeros(len(repeated) + window, np.int32)
            edge[starts] += 1
            edge[starts + window] -= 1
            covered = np.cumsum(edge)[: len(words.starts)] > 0
            removed = np.bincount(words.text_of, covered, batch.num_rows).astype(np.int64)
            yield batch, {"n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed), "kept_text": _joined(words, ~covered)}

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35, sketch_bits: int = 28) -> DataFrame:
    """Add n_words, n_removed and kept_text (the words left, joined by one space) to `docs`.

    Needs a string column `text`; other columns pass through, except that one named like a
    result is replaced. A null, empty or short text has no window: nothing is removed and
    kept_text holds its words ('' for none). Repeated rows are copies of each other, so all of
    their windows go. An empty table gives an empty table. No column has to be a key."""
    if window < 2 or not SLICE_BITS < sketch_bits < 36:
        raise ValueError("window must be at least 2 and sketch_bits from 17 to 35")
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_anchor_sketch(docs, window, sketch_bits))
    # Texts are told apart by their contents: equal ones have no window that is alone.
    keyed = docs.withColumns({"_text_a": F.xxhash64("text"), "_text_b": F.xxhash64(F.lit(1), "text")})
    suspects = keyed.select("text", "_text_a", "_text_b").mapInArrow(
        _suspect_rows(window, sketch), "key_a long, key_b long, _text_a long, _text_b long, at long"
    )
    alone = (
        suspects.groupBy("key_a", "key_b")
        .agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("_text_a", "_text_b", "at")))
        .filter("n = 1")
        .groupBy("_text_a", "_text_b")
        .agg(F.collect_list("at").alias("_alone"))
    )
    joined = keyed.join(alone, ["_text_a", "_text_b"], "left")
    return with_results(joined, "n_words long, n_removed long, kept_text string", _removal(window, sketch), ("_text_a", "_text_b", "_alone"))
