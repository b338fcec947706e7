"""Exact numbers of different elite reviewers for any group of businesses.

Counts per business can't be added up, since authors review many. Each author gets a number, and
the stored table keeps which numbers reviewed each business. For a group, its numbers become bits
of a few fixed-size bitmaps: they are built before the shuffle, merge in any order, and their set
bits are the exact count. Larger groups merge the bitmaps of smaller ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.dimensions import business_labels
from starhouse.operators.numbering import number_rows
from starhouse.operators.sinks import replace_table
from starhouse.plans.warehouse import Warehouse


def store_elite_authors(wh: Warehouse, folder: str) -> DataFrame:
    """Store (business_id, bucket, position), one row for each elite author who reviewed a business.

    Bucket and position are where the author's number lies in a bitmap."""
    elite = wh.elite.select("user_id").distinct()
    authors = number_rows(elite, folder, "elite_author_number", "number")
    pairs = wh.ratings.where("business_id is not null").select("business_id", "user_id").distinct().join(authors, "user_id")
    bits = pairs.select("business_id", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("position"))
    return replace_table(bits, folder, "business_elite_author")


def elite_bitmaps(stored: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """(keys, bucket, bits) for the businesses that ``groups`` (business_id, keys) puts together."""
    return stored.join(groups, "business_id").groupBy(*keys, "bucket").agg(F.bitmap_construct_agg("position").alias("bits"))


def count_authors(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """(keys, elite_authors) from bitmaps that hold each bucket of a group once."""
    return bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("bits")).alias("elite_authors"))


def elite_reach(businesses: DataFrame, wh: Warehouse, stored: DataFrame) -> DataFrame:
    """Businesses and different elite authors per state, trimmed category label, both together and overall.

    Only the smallest groups read the stored authors. ``whole`` marks the rows that stand for a
    business whatever its labels."""
    states = wh.business.select("business_id", "state")
    labelled = states.join(business_labels(businesses, trim=True), "business_id").select("business_id", "state", F.lit(False).alias("whole"), "category_name")
    member = states.select("*", F.lit(True).alias("whole"), F.lit(None).cast("string").alias("category_name")).unionByName(labelled)
    small, large = ("state", "whole", "category_name"), ("whole", "category_name")
    bitmaps = elite_bitmaps(stored, member, *small)
    merged = bitmaps.groupBy(*large, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    counts = member.groupBy(*small).agg(F.count(F.lit(1)).alias("businesses"))

    def rows(counted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        by_state = "state" in keys
        names = ("state", "state_category") if by_state else ("all", "category")
        found = [F.col(c) if c in counted.columns else F.lit(0).cast("bigint").alias(c) for c in ("businesses", "elite_authors")]
        state = F.col("state") if by_state else F.lit(None).cast("string").alias("state")
        return counted.select(F.when(F.col("whole"), names[0]).otherwise(names[1]).alias("level"), state, "category_name", *found)

    parts = [
        rows(counts, small),
        rows(counts.groupBy(*large).agg(F.sum("businesses").alias("businesses")), large),
        rows(count_authors(bitmaps, *small), small),
        rows(count_authors(merged, *large), large),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return every.groupBy("level", "state", "category_name").agg(F.sum("businesses").alias("businesses"), F.sum("elite_authors").alias("elite_authors"))
