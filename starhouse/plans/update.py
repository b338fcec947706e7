"""Bring batches of new reviews and elite years into a stored warehouse without a full load.

A batch changes little: reviews enter, authors who become elite bring in their earlier reviews,
an earlier elite year moves the year of an author's reviews, and the facts of the businesses that
these reviews or authors touch follow. Each of these change sets is as small as the batch and is
joined to the stored tables; the rest of a table is copied without being aggregated again, and
tables that only grow get one more folder. One commit record makes all of it visible at once, so a
stop midway leaves the warehouse as it was.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import dimensions as dims
from starhouse.operators.facts import fact_tendency
from starhouse.operators.sinks import commit_load, load_record, new_version, read_folders, write_versioned
from starhouse.plans.load import UPKEEP_TABLES, read_warehouse
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import ELITE_YEARS, REVIEWS, WAREHOUSE_TABLES

MEASURES = ("average_stars", "useful_reviews", "elite_average_stars", "elite_count")


@dataclass(frozen=True)
class UpdateResult:
    """The warehouse before and after an update; ``changed`` is False for a batch it held already."""

    before: Warehouse
    after: Warehouse
    changed: bool


def batch_digest(reviews: DataFrame, elite_years: DataFrame) -> str:
    """A digest of the rows of a batch, whatever their order or files."""
    found = []
    for rows, schema in ((reviews, REVIEWS), (elite_years, ELITE_YEARS)):
        hashes = rows.select(F.xxhash64(*schema.fieldNames()).cast("decimal(38,0)").alias("h"), F.hash(*schema.fieldNames()).cast("bigint").alias("g"))
        found += hashes.agg(F.count("h"), F.sum("h"), F.sum("g")).first()
    return hashlib.sha256(repr(found).encode()).hexdigest()


def _same_review(other: str):
    return F.col("review_id").eqNullSafe(F.col(other))


def update_warehouse(spark: SparkSession, root: str, reviews: DataFrame, elite_years: DataFrame, reviewers: DataFrame) -> UpdateResult:
    """Bring new ``reviews`` and ``elite_years`` into the warehouse under ``root``.

    Afterwards its tables equal a full load of all rows seen so far. ``reviewers`` is the table of
    all known reviewers, in which the batch's elite members are looked up. A batch whose rows were
    brought in before changes nothing, which makes it safe to repeat one after a stop. The
    warehouse must have been loaded with ``updatable=True``."""
    record = load_record(spark, root)
    if record is None or set(UPKEEP_TABLES) - set(record.folders):
        raise ValueError(f"no warehouse under {root} that was loaded with updatable=True")
    before = read_warehouse(spark, root)
    digest = batch_digest(reviews, elite_years)
    if digest in record.brought:
        return UpdateResult(before, before, False)
    version, folders = new_version(), dict(record.folders)
    waiting, authors = (read_folders(spark, folders[n]) for n in UPKEEP_TABLES)

    # Authors: who becomes elite, and whose first elite year moves.
    known, named = dims.elite_first_year(authors), dims.elite_first_year(elite_years)
    became = named.join(known, "user_id", "left_anti")
    moved = named.withColumnRenamed("year", "new_year").join(known, "user_id").where("new_year < year").select("user_id", "new_year")
    every_author = authors.unionByName(named)

    # Reviews that enter, kept as a change set: new ones of elite authors, and earlier ones of authors who became elite.
    new = dims.elite_review_candidates(reviews, every_author)
    woken = waiting.join(became, "user_id").select(*dims.REVIEW_COLUMNS)
    entering = read_folders(spark, write_versioned(new.unionByName(woken), root, "entering_review", version))
    ids = entering.select(F.col("review_id").alias("entering_id")).distinct()
    year = F.coalesce("new_year", "year").alias("year")
    stored = before.review.join(moved, "user_id", "left").select(*[year if c == "year" else c for c in dims.REVIEW_COLUMNS])
    contested = stored.join(ids, _same_review("entering_id"), "left_semi")
    winners = dims.keep_one_per_review(contested.unionByName(entering)).select(*dims.REVIEW_COLUMNS)
    untouched = stored.join(ids, _same_review("entering_id"), "left_anti")
    growing = {
        "elite": dims.dim_elite(elite_years, reviewers),
        "elite_author": named,
        "waiting_review": dims.waiting_reviews(reviews, every_author),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = pool.submit(write_versioned, untouched.unionByName(winners), root, "review", version)
        added = {n: pool.submit(write_versioned, rows, root, n, version) for n, rows in growing.items()}
        folders["review"] = [written.result()]
        folders |= {n: [*folders[n], f.result()] for n, f in added.items()}
    review, elite = read_folders(spark, folders["review"]), read_folders(spark, folders["elite"])

    # Facts of the businesses that gained or lost a review, or that an author with new elite years reviewed.
    lost = before.review.join(ids, _same_review("entering_id"), "left_semi").select("business_id")
    weighed = review.join(named.select("user_id"), "user_id", "left_semi").select("business_id")
    touched = entering.select("business_id").union(lost).union(weighed).where("business_id is not null").distinct()
    touched = read_folders(spark, write_versioned(touched, root, "touched_business", version))
    own = [table.join(touched, "business_id", "left_semi") for table in (before.business, review, before.business_category)]
    facts = fact_tendency(own[0], own[1].drop("text", "date"), elite, own[2])
    kept = before.tendency.join(touched, "business_id", "left_anti")
    folders["tendency"] = [write_versioned(kept.unionByName(facts), root, "tendency", version)]

    commit_load(spark, root, version, folders, [*record.brought, digest])
    after = Warehouse.from_tables({n: read_folders(spark, folders[n]) for n in WAREHOUSE_TABLES})
    return UpdateResult(before, after, True)


def fact_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Each business's review measures in two states of the warehouse, unchanged ones included."""
    old = before.tendency.select("business_id", *[F.col(m).alias(f"{m}_before") for m in MEASURES])
    pairs = [c for m in MEASURES for c in (f"{m}_before", m)]
    return after.tendency.join(old, "business_id", "left").select("business_id", *pairs)
