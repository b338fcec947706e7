"""Data-quality views of the load: rejected reviews, raw attribute values, and a cheap
estimate of elite reviewers per business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from starhouse.functions import lenient_flag, unquote_wifi
from starhouse.operators.dimensions import MAX_TEXT_CHARS, elite_first_year, nulls_last_key
from starhouse.operators.skew import repeat_rows
from starhouse.sources.schemas import PARSED_ATTRIBUTES, WIFI

REJECTION_REASONS = ("not_elite", "null_text", "too_long", "duplicate_id")


def review_rejections(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Every source review row left out of the review table, with the first reason that
    applies: not_elite, null_text, too_long, duplicate_id.

    The first three come straight from the scan. Passing rows are counted per (review_id,
    user_id, business_id). These columns lead the survivor order, so they say which of a
    review_id's rows survives, without its text; every other passing row is a duplicate. The
    survivor is joined on all three, which spreads a much repeated review_id, and its copies are
    generated by :func:`repeat_rows`, which spreads a large count over many tasks."""
    authors = elite_first_year(elite_years).select("user_id", F.lit(True).alias("_elite"))
    reason = (
        F.when(F.col("_elite").isNull(), F.lit("not_elite"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.length("text") >= MAX_TEXT_CHARS, F.lit("too_long"))
    )
    ids = ["review_id", "user_id", "business_id"]
    rows = reviews.join(authors, "user_id", "left").select(*ids, reason.alias("reason"))
    groups = rows.where("reason is null").groupBy(*ids).agg(F.count(F.lit(1)).alias("n"))
    best = groups.groupBy("review_id").agg(F.min(nulls_last_key("user_id", "business_id")).alias("best"))
    survivors = best.select(
        F.col("review_id").alias("s_review"), F.col("best.user_id").alias("s_user"), F.col("best.business_id").alias("s_business")
    )
    same = (
        F.col("review_id").eqNullSafe(F.col("s_review"))
        & (F.col("user_id") == F.col("s_user"))
        & F.col("business_id").eqNullSafe(F.col("s_business"))
    )
    duplicates = groups.join(survivors, same, "left").select(
        *ids,
        F.lit("duplicate_id").alias("reason"),
        (F.col("n") - F.when(F.col("s_user").isNotNull(), F.lit(1)).otherwise(F.lit(0))).alias("copies"),
    )
    return rows.where("reason is not null").unionByName(repeat_rows(duplicates, "copies"))


def business_attribute_profile(businesses: DataFrame) -> DataFrame:
    """Per parsed attribute and exact raw value: how the warehouse reads it and how many
    businesses hold it. One pass: the 13 attributes are stacked into rows and counted in
    one aggregation."""
    entries = []
    for name in PARSED_ATTRIBUTES:
        raw = F.col(f"attributes.{name}")
        parsed = unquote_wifi(raw) if name == WIFI else lenient_flag(raw).cast("string")
        entries.append(F.struct(F.lit(name).alias("attribute"), raw.alias("raw_value"), parsed.alias("parsed")))
    stacked = businesses.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return stacked.groupBy("attribute", "raw_value", "parsed").agg(F.count(F.lit(1)).alias("businesses"))


def column_totals(table: DataFrame) -> DataFrame:
    """Control totals, one row per column: rows of the table, filled values and, for a numeric
    column with values, their sum. One aggregation over the table."""
    totals = []
    for field in table.schema.fields:
        c = F.col(f"`{field.name}`")
        # Whole numbers are summed as decimals: a few hashed ids already exceed a bigint.
        value = c.cast("decimal(20,0)") if isinstance(field.dataType, IntegralType) else c
        total = F.sum(value) if isinstance(field.dataType, NumericType) else F.lit(None)
        totals.append(F.struct(F.lit(field.name).alias("column_name"), F.count(c).alias("filled"), total.cast("double").alias("total")))
    rows = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*totals).alias("columns"))
    return rows.select("row_count", F.inline("columns")).select("column_name", "row_count", "filled", "total")


# Size of the HLL sketches (2^16 registers when dense): relative standard error about 0.4%,
# so the 5% bound is more than ten standard errors. Small sets stay exact coupon lists.
ELITE_COUNT_LG_K = 16


def approx_elite_count(business: DataFrame, review: DataFrame, elite: DataFrame) -> DataFrame:
    """Estimated distinct elite authors per business, from HLL sketches merged map-side:
    the reviews are aggregated once per business without a per-author shuffle.

    The DataSketches HLL sketch keeps a small set of distinct hashes exactly (list and set
    modes) and switches to registers only for large sets, so small counts are exact
    where a register-only sketch would merge colliding authors."""
    elite_users = elite.select("user_id").distinct()
    elite_reviews = review.where(F.col("business_id").isNotNull()).select("business_id", "user_id").join(
        elite_users, "user_id", "left_semi"
    )
    estimates = elite_reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", ELITE_COUNT_LG_K)).alias("estimate")
    )
    return business.select("business_id").join(estimates, "business_id", "left").select(
        "business_id", F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("elite_count_estimate")
    )
