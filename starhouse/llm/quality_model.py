"""A text classifier with learned subword embeddings.

A text's features are its words and its byte runs of 3 and 5, hashed into a fixed number of
buckets. Each bucket has a learned vector; the mean vector of all features goes through a
softmax layer with two outputs. Both are trained together by stochastic gradient descent on
a bounded number of labelled texts. Scoring needs only the difference of the two outputs, so
every bucket comes down to one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import with_results
from starhouse.llm.words import in_slices, mix, split_words

RUNS = (3, 5)
BUCKET_BITS = 18


@dataclass(frozen=True)
class QualityModel:
    """weights: what each bucket adds to the log-odds of label 1; offset: the log-odds of no text."""

    weights: np.ndarray
    offset: float


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and each length of byte runs: the buckets of all texts, and where each text's begin."""
    words = split_words(texts)
    hashes, shift = words.hashes(), np.uint64(64 - BUCKET_BITS)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]  # a word said twice in a row is a feature of its own
    found = [(np.where(again, np.uint64(1), hashes >> shift).astype(np.int32), words.first)]
    ends = np.concatenate([words.starts, [len(words.data)]])[words.first]
    first = np.maximum.accumulate(ends)
    for length in RUNS:
        n = max(0, len(words.data) - length + 1)
        code = np.zeros(n, np.uint64)
        for k in range(length):
            code |= words.data[k : k + n].astype(np.uint64) << np.uint64(8 * k)
        found.append(((code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(length) >> shift).astype(np.int32), np.minimum(first, n)))
    return found


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each labelled text and their shares of its features."""
    for batch in in_slices(batches):
        features = _features(batch.column("text"))
        rows = []
        for i in range(batch.num_rows):
            buckets, counts = np.unique(np.concatenate([b[f[i] : f[i + 1]] for b, f in features]), return_counts=True)
            rows.append((buckets.tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["label", "buckets", "shares"])


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], dimensions: int = 8, epochs: int = 6, rate: float = 2.0) -> QualityModel:
    """Learn from (label, buckets, shares) by stochastic gradient descent with a falling rate."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            label, buckets, shares = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            hidden = shares @ vectors[buckets]
            scores = np.exp((z := hidden @ output + bias) - z.max())
            error = scores / scores.sum()
            error[label] -= 1
            back = output @ error
            output -= now * np.outer(hidden, error)
            bias -= 0.02 * now * error
            vectors[buckets] -= (now * len(buckets) ** 0.5) * shares[:, None] * back
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 2000) -> QualityModel:
    """Learn from texts of `docs` (doc_id, text) that `labels` (doc_id, quality 0 or 1) marks.

    At most `most_rows` labelled rows are used, picked by a hash of doc_id; `usable` narrows the
    labels down first. Without any label, every text scores one half."""
    marked = labels.filter("doc_id is not null and quality in (0, 1)")
    marked = marked.filter(usable) if usable is not None else marked
    marked = marked.select("doc_id", F.col("quality").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "label")
    found = rows.mapInArrow(_bags, "label int, buckets binary, shares binary").toLocalIterator()
    bags = [(r.label, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in found]
    bags.sort(key=lambda bag: (bag[0], int(mix(np.array([bag[1].sum()], np.uint64))[0]), len(bag[1])))
    return train([bag for bag in bags if len(bag[1])])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality, the probability of label 1, to `docs` (text, any others).

    A null or empty text has the score of no features. Repeated rows get the same score. A
    column named quality is replaced."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for batch in in_slices(batches):
            total, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for buckets, first in _features(batch.column("text")):
                sums = np.concatenate([[0], np.cumsum(model.weights[buckets], dtype=np.float64)])
                total += sums[first[1:]] - sums[first[:-1]]
                n += np.diff(first)
            yield batch, {"quality": pa.array(1 / (1 + np.exp(-(model.offset + total / np.maximum(1, n)))))}

    return with_results(docs, "quality double", work)
