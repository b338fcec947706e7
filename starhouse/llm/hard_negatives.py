"""Hard negatives for contrastive training, found by a vertical scan over columns of vectors.

Candidates lie in blocks, one array per dimension. An anchor reads the dimensions in descending
order of its own components' magnitude, so its partial scores soon carry most of their weight.
What the unread dimensions can still add lies between sums of each column's least and greatest
contribution. These bounds rule out candidates that can't reach an open place or miss the score
window for sure, and only the remaining ones are read on. The scores left at the end are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.frames import stored

STEP = 8
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


class Block:
    """Candidates by dimension, with the least and greatest component of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (least, greatest) score window, the places and scores of its `k` best among `rows`; ties to smaller ids."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(anchor[order] * np.stack([self.low, self.high])[:, order], axis=0)
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        scores = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            scores = scores + anchor[read] @ (self.columns[read] if len(rows) == len(self.ids) else self.columns[read[:, None], rows])
            least, most = scores + rest[0, min(at + STEP, len(order))], scores + rest[1, min(at + STEP, len(order))]
            alive = np.zeros(len(rows), bool)
            for low, high in windows:
                within = least[(least >= low) & (most <= high)]
                bar = max(low, np.partition(within, -k)[-k]) if len(within) >= k else low
                alive |= (most >= bar) & (least <= high)
            if not alive.all():
                rows, scores = rows[alive], scores[alive]
            if not len(rows):
                break
        found = []
        for low, high in windows:
            own = np.flatnonzero((scores >= low) & (scores <= high))
            own = own[np.lexsort((self.ids[rows[own]], -scores[own]))[:k]]
            found.append((rows[own], scores[own]))
        return found


def _scan(k: int, share: tuple[int, int] | None):
    """Scan each block for its anchors, which come after its candidates.

    Without `share`, look for an anchor's best of its own label; with it, for those of other labels
    whose score lies between these percentages of each positive's."""

    def look(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        same = block.labels == anchor["label"]
        if share is None:
            rows, windows, goals = np.flatnonzero(same & (block.ids != anchor["id"])), [(-np.inf, np.inf)], [{"id": None, "score": None}]
        else:
            goals = anchor["positives"]
            rows = np.flatnonzero(~same)
            windows = [(-(-share[0] * p["score"] // 100), share[1] * p["score"] // 100) for p in goals]
        if len(rows):
            for goal, (places, scores) in zip(goals, block.best(vector, rows, np.array(windows, float), k)):
                for place, score in zip(places.tolist(), scores.tolist()):
                    yield anchor["id"], goal["id"], goal["score"], int(block.ids[place]), int(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, key = None, [], None
        for batch in batches:
            found = []
            keys = np.stack([batch.column(n).to_numpy() for n in ("block", "size", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                own = batch.slice(a, b - a)
                vectors = own.column("vector").flatten().to_numpy().reshape(b - a, -1).astype(float)
                if tuple(keys[:2, a]) != key:
                    block, parts, key = None, [], tuple(keys[:2, a])
                if not keys[2, a]:
                    parts.append((own.column("id").to_numpy(), own.column("label").to_numpy(), vectors))
                    continue
                if parts:
                    block, parts = Block(*map(np.concatenate, zip(*parts))), []
                if block is not None:
                    for anchor, vector in zip(own.select(["id", "label", "positives"]).to_pylist(), vectors):
                        found += look(block, anchor, vector)
            names = [f.split()[0] for f in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], names)

    return run


def mine_hard_negatives(vectors: DataFrame, asks: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), block_rows: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row for which `asks` holds.

    `vectors` has id (long), label (long) and vector (array of whole numbers below 2**20); the score
    is the inner product, higher first, ties to the smaller id. An anchor's positives are its best
    `positives` other rows of its label. For each, the first `negatives` rows of other labels follow
    whose score is between `share` percent of the positive's. Fewer matches give fewer rows.
    Rows with a null id, label, vector or component, and empty vectors, take no part; of
    rows with one id the least (label, vector) counts. Vectors meet only those with as many
    components. An empty table gives none. All anchors visit all blocks, a bounded set of
    candidates each, so neither a common label nor copies of one vector burden one task."""
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    one = vectors.filter(usable).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    held = stored(one.select("id", F.col("row.label").cast("long").alias("label"), F.col("row.vector").alias("vector"), F.size("row.vector").alias("size")))
    blocks = max(1, -(-held.count() // block_rows))
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    candidates = held.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), "*", none.alias("positives"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def scan(anchors: DataFrame, k: int, share: tuple[int, int] | None) -> DataFrame:
        rows = candidates.unionByName(anchors.select(every, F.lit(1).alias("asks"), "*"))
        return rows.repartition("block", "size").sortWithinPartitions("block", "size", "asks").mapInArrow(_scan(k, share), FOUND)

    def first(found: DataFrame, k: int, *key: str) -> DataFrame:
        best = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    anchors = held.filter(asks)
    goals = first(scan(anchors.withColumn("positives", none), positives, None), positives, "anchor_id")
    goals = goals.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = anchors.join(goals, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    return first(scan(asked, negatives, share), negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
