"""Exact top-k search by inner product with M-trees.

Inner products order candidates as distances do once each vector gets one more component
that makes all of them equally long. The vectors are dealt evenly over trees of bounded size,
copies of one vector included. A tree has pages of vectors; a page knows its router, the
radius that covers it, and each vector's distance to the router. For every query the pages
are visited from the best bound on. By the triangle inequality, a page whose bound can't reach
the current k-th score ends the search, and a vector whose stored distance rules it out is
never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 128
NO_SCORE = np.iinfo(np.int64).min


class Page(NamedTuple):
    """Vectors with their ids and distances to the router, and the largest of these distances."""

    ids: np.ndarray
    vectors: np.ndarray
    to_router: np.ndarray
    radius: float


class MTree:
    """Pages of vectors below one page of routers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = (vectors**2).sum(1)
        self.longest = lengths.max()
        points = np.column_stack([vectors, np.sqrt(self.longest - lengths)])
        some = points[np.linspace(0, len(ids) - 1, -(-len(ids) // PAGE)).astype(int)]
        nearest = ((some**2).sum(1) - 2 * points @ some.T).argmin(1)
        order = np.lexsort((ids, nearest))
        self.pages, routers = [], []
        for _, own in groupby(order, key=lambda i: nearest[i]):
            own = np.array(list(own))
            for part in np.array_split(own, -(-len(own) // (2 * PAGE))):
                router = points[part].mean(0)
                distance = np.sqrt(((points[part] - router) ** 2).sum(1))
                routers.append(router)
                self.pages.append(Page(ids[part], vectors[part], distance, distance.max()))
        self.routers = np.array(routers)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best, ties to the smaller id; NO_SCORE where there are fewer."""
        sizes = (queries**2).sum(1)
        bare = np.column_stack([queries, np.zeros(len(queries))])
        apart = np.sqrt(np.maximum(0, sizes[:, None] + (self.routers**2).sum(1) - 2 * bare @ self.routers.T))
        most = lambda distance, size: (size + self.longest - np.maximum(0, distance) ** 2) / 2 + 0.25
        bounds = most(apart - [p.radius for p in self.pages], sizes[:, None])
        visits = np.argsort(-bounds, axis=1)
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for turn in range(len(self.pages)):
            page_of = visits[active, turn]
            open_ = bounds[active, page_of] >= scores[active, -1]
            active, page_of = active[open_], page_of[open_]
            for number in np.unique(page_of):
                own, page = active[page_of == number], self.pages[number]
                possible = most(np.abs(apart[own, number, None] - page.to_router), sizes[own, None]) >= scores[own, -1:]
                near = np.flatnonzero(possible.any(0))
                found = np.rint(queries[own] @ page.vectors[near].T).astype(np.int64)
                found[page.ids[near] == query_ids[own, None]] = NO_SCORE
                every = np.concatenate([scores[own], found], 1)
                names = np.concatenate([ids[own], np.broadcast_to(page.ids[near], found.shape)], 1)
                best = np.lexsort((names, -np.maximum(every, NO_SCORE + 1)), axis=1)[:, :k]
                scores[own], ids[own] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
        return scores, ids


def _search(k: int):
    """Search each tree; its vectors come before the queries."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in ("tree", "size", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    vectors = pa.compute.list_flatten(batch.column("vector").slice(a, b - a)).to_numpy().reshape(b - a, -1)
                    yield tuple(keys[:, a]), batch.column("id").to_numpy()[a:b], vectors.astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(groups(batches), key=lambda x: x[0][:2]):
            held, tree = [], None
            for (_, _, asks), ids, vectors in parts:
                if not asks:
                    held.append((ids, vectors))
                    continue
                if tree is None and held:
                    tree, held = MTree(*map(np.concatenate, zip(*held))), []
                if tree is not None:
                    scores, names = tree.search(ids, vectors, k)
                    real = scores != NO_SCORE
                    columns = np.repeat(ids, real.sum(1)), names[real], scores[real]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run


def nearest_by_inner_product(vectors: DataFrame, asks: Column, k: int = 20, tree_rows: int = 8192) -> DataFrame:
    """(query_id, rank, id, score): the `k` best matches of each row for which `asks` holds.

    `vectors` has id (long) and vector (array of whole numbers below 2**20); a row never matches
    its own id. Ties go to the smaller id. Vectors meet only those with as many components.
    Rows with a null id, vector or component, and empty vectors, take no part; of rows with one id the least vector
    counts. Fewer than k candidates give fewer rows; an empty table gives none."""
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.filter(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    trees = max(1, -(-vectors.count() // tree_rows))
    sized = vectors.withColumn("size", F.size("vector"))
    held = sized.select(F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree"), "size", F.lit(0).alias("asks"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    asked = sized.filter(asks).select(every, "size", F.lit(1).alias("asks"), "id", "vector")
    rows = held.union(asked).repartition("tree", "size").sortWithinPartitions("tree", "size", "asks")
    found = rows.mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
