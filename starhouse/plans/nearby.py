"""Competitors near each business: how many, how they rate, and which is the nearest.

Businesses are points on a sphere in space, sorted into cubes that are as wide as the radius is
long. Whatever lies within the radius is in the same or a neighbouring cube, also across the date
line and at the poles. A crowded cube is split into blocks of bounded size, and each business meets
a block at once, as arrays: no row is made for a pair. Businesses without a competitor so near look
again in cubes four times as wide, until these hold the whole sphere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.dimensions import business_labels
from starhouse.operators.sinks import replace_table

EARTH_METRES = 6_371_000
BLOCK_ROWS = 4096
QUERY_ROWS = 128
WIDER = 4
_KEYS = ("cx", "cy", "cz", "block", "asks")
_FOUND = "business_id string, competitors bigint, stars double, rated bigint, nearest_m bigint, nearest_id string"


def _labels(lists: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and labels of all entries of some list columns, one after another."""
    flat = np.concatenate([x.flatten().to_numpy() for x in lists])
    sizes = np.concatenate([x.value_lengths().to_numpy() for x in lists])
    return np.repeat(np.arange(len(sizes)), sizes), flat


class _Block:
    """Businesses of one cube, by id, and which of the block's labels each lists."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self.ids = np.array([i for b in batches for i in b.column("business_id").to_pylist()], object)
        order = np.argsort(self.ids)  # by code point, so the first of equal distances has the smallest id
        column = lambda name: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in batches]).astype(float)[order]
        self.ids, self.points, self.stars = self.ids[order], np.column_stack([column(c) for c in "xyz"]), column("stars")
        rows, labels = _labels([b.column("labels") for b in batches])
        self.names, label = np.unique(labels, return_inverse=True)
        self.lists = np.zeros((len(self.names), len(order)), np.float32)
        self.lists[label, np.argsort(order)[rows]] = 1

    def meet(self, asking: pa.RecordBatch, radius_m: int) -> Iterator[tuple]:
        """Each asking business with what it finds here."""
        ids = asking.column("business_id").to_pylist()
        points = np.column_stack([asking.column(c).to_numpy() for c in "xyz"])
        rows, labels = _labels([asking.column("labels")])
        at = np.minimum(np.searchsorted(self.names, labels), len(self.names) - 1)
        known = self.names[at] == labels
        wanted = np.zeros((len(ids), len(self.names)), np.float32)
        wanted[rows[known], at[known]] = 1
        chords = np.sqrt(sum((points[:, None, i] - self.points[None, :, i]) ** 2 for i in range(3)))
        metres = np.floor(2 * EARTH_METRES * np.arcsin(np.minimum(1, chords / 2)) + 0.5)
        metres[(wanted @ self.lists == 0) | (np.array(ids, object)[:, None] == self.ids)] = np.inf
        near, rated = metres <= radius_m, ~np.isnan(self.stars)
        first = metres.argmin(1)
        for i, best in enumerate(metres[np.arange(len(ids)), first].tolist()):
            if best < np.inf:
                own = near[i] & rated
                yield ids[i], int(near[i].sum()), float(self.stars[own].sum()), int(own.sum()), int(best), self.ids[first[i]]


def _search(radius_m: int):
    """Let each block's askers, which come after its businesses, meet the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        names = [f.split()[0] for f in _FOUND.split(", ")]
        for batch in batches:
            keys, found = np.stack([batch.column(k).to_numpy() for k in _KEYS]), []
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if tuple(keys[:4, a]) != key:
                    key, held, block = tuple(keys[:4, a]), [], None
                if not keys[4, a]:
                    held.append(batch.slice(a, b - a))
                    continue
                block = block or (_Block(held) if held else None)
                for at in range(a, b if block else a, QUERY_ROWS):
                    found += block.meet(batch.slice(at, min(QUERY_ROWS, b - at)), radius_m)
            kinds = [pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 6, kinds)], names)

    return run


def _within(places: DataFrame, asking: DataFrame, reach_m: float, radius_m: int) -> DataFrame:
    """What each asking business finds in its own and the neighbouring cubes, each as wide as ``reach_m`` is long."""
    side = 2 * np.sin(min(reach_m / EARTH_METRES, np.pi) / 2) * (1 + 1e-9)
    cube = [F.floor(F.col(c) / F.lit(float(side))).alias(f"c{c}") for c in "xyz"]
    placed = places.select("*", *cube)
    crowd = placed.groupBy("cx", "cy", "cz").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    held = placed.join(crowd, ["cx", "cy", "cz"]).withColumn("block", F.pmod(F.xxhash64("business_id"), F.col("blocks")).cast("int"))
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    asked = asking.select("*", *cube)
    for c in "xyz":
        asked = asked.withColumn("_step", F.explode(around)).withColumn(f"c{c}", F.col(f"c{c}") + F.col("_step")).drop("_step")
    asked = asked.join(crowd, ["cx", "cy", "cz"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["business_id", *"xyz", "stars", "labels", "cx", "cy", "cz", "block"]
    rows = held.select(*columns, F.lit(0).alias("asks")).unionByName(asked.select(*columns, F.lit(1).alias("asks")))
    rows = rows.repartition("cx", "cy", "cz", "block").sortWithinPartitions(*_KEYS)
    return rows.mapInArrow(_search(radius_m), _FOUND)


def nearby_competitors(businesses: DataFrame, folder: str, radius_km: float = 100) -> DataFrame:
    """Per open business with a position: competitors within ``radius_km``, their mean stars, and the nearest of all.

    Competitors are other such businesses that share a trimmed, non-empty label. Distances are
    rounded to whole metres. Steps are stored under ``folder``."""
    radius_m = int(radius_km * 1000)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    labels = business_labels(businesses, trim=True).where("category_name <> ''").groupBy("business_id").agg(F.collect_set(F.xxhash64("category_name")).alias("labels"))
    taking_part = businesses.where("is_open = 1 and latitude between -90 and 90 and longitude between -180 and 180")
    places = taking_part.select("business_id", "stars", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    places = replace_table(places.join(labels, "business_id", "left"), folder, "business_place")
    listed = places.where("labels is not null")
    total = lambda found: found.groupBy("business_id").agg(
        F.sum("competitors").alias("competitors"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated"), F.min(F.struct("nearest_m", "nearest_id")).alias("nearest")
    )
    reach = radius_m + 1.0
    known = replace_table(total(_within(listed, listed, reach, radius_m)), folder, "competitor_search")
    best, counts = known.select("business_id", "nearest"), known.select("business_id", "competitors", "stars", "rated")
    while reach < np.pi * EARTH_METRES:
        # A competitor found beyond the reach of the last cubes may not be the nearest one.
        settled = best.where(F.col("nearest.nearest_m") < int(reach))
        open_ = listed.join(settled, "business_id", "left_anti")
        reach *= WIDER
        further = total(_within(listed, open_, reach, radius_m)).select("business_id", "nearest")
        best = replace_table(settled.unionByName(further), folder, "nearest_competitor")
    mean = F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("competitor_stars")
    return places.select("business_id").join(counts, "business_id", "left").join(best, "business_id", "left").select(
        "business_id", F.coalesce("competitors", F.lit(0)).cast("bigint").alias("competitors"), mean, F.col("nearest.nearest_id").alias("nearest_id"), F.col("nearest.nearest_m").alias("nearest_m")
    )
