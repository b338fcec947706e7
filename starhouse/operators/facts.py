"""The ``tendency`` fact table and the per-business review activity behind the reports.

The warehouse defines its measures over a join of every review with every elite year of
its author and every category of its business. Materialising that join multiplies the
review rows; here the same values come from aggregates:

* k = the author's number of elite rows, w = max(k, 1), c = the business's bridge rows;
* average_stars       = Σ w·stars / Σ w
* useful_reviews      = max(c, 1) · Σ w·useful
* elite_average_stars = Σ k·a / Σ k over reviews whose author has k > 0 and a known
  average a
* elite_count         = distinct authors with k > 0

Reviews are aggregated first per (business, author), then joined to the authors' elite
weights, then aggregated per business. Both aggregations have a map-side partial step,
so neither a business nor an author holding a large share of all reviews reaches one
task whole, and the join sees one row per (business, author) instead of one per review.
The distinct author count falls out of the first step instead of needing a separate
distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import as_decimal, ratio
from starhouse.operators.dimensions import accessibility_id, restaurant_id, service_id

FACT_COLUMNS = (
    "business_id",
    "business_name",
    "review_count",
    "business_stars",
    "service_id",
    "restaurant_id",
    "accessibility_id",
    "average_stars",
    "useful_reviews",
    "category_count",
    "elite_average_stars",
    "elite_count",
)

# Scale at which reviewer averages are summed exactly; it holds all digits of a double from 1 to 5.
AVERAGE_SCALE = 16


def author_weights(elite: DataFrame) -> DataFrame:
    """(user_id, k, a): each author of the elite dimension with its number of elite rows
    and its average stars."""
    return elite.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"), F.max("average_stars").alias("a"))


def author_review_sums(review: DataFrame) -> DataFrame:
    """Per (business, author): unweighted review counts and sums.

    Aggregating before the author weights are joined keeps the join small and skew-free:
    an author with millions of reviews contributes one row per business reviewed, and
    the partial aggregation combines rows map-side before the shuffle."""
    stars, useful = F.col("stars"), F.col("useful")

    def for_useful(value: int, expr):
        return F.when(useful == value, expr)

    return (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(stars).alias("n_stars"),
            F.sum(stars).alias("s_stars"),
            F.sum(useful).alias("s_useful"),
            F.count(for_useful(1, F.lit(1))).alias("n_useful_1"),
            F.count(for_useful(0, F.lit(1))).alias("n_useful_0"),
            F.sum(for_useful(1, stars)).alias("s_stars_1"),
            F.count(for_useful(1, stars)).alias("n_stars_1"),
            F.sum(for_useful(0, stars)).alias("s_stars_0"),
            F.count(for_useful(0, stars)).alias("n_stars_0"),
        )
    )


def weighted_author_sums(review: DataFrame, elite: DataFrame) -> DataFrame:
    """:func:`author_review_sums` with the author's k (0 when the author has no elite
    row) and average a."""
    joined = author_review_sums(review).join(author_weights(elite), "user_id", "left")
    return joined.withColumn("k", F.coalesce(F.col("k"), F.lit(0)))


def business_review_measures(review: DataFrame, elite: DataFrame, weighted: bool = True) -> DataFrame:
    """Per business: stars sums, useful sum, elite average sums and elite author count.

    With ``weighted`` each review counts w = max(k, 1) times and an author's average k
    times, as the warehouse's join does; otherwise every review counts once."""
    rows = weighted_author_sums(review, elite)
    k = F.col("k")
    w = F.greatest(k, F.lit(1)) if weighted else F.lit(1)
    v = k if weighted else F.lit(1)
    elite_known = (k > 0) & F.col("a").isNotNull()
    a = as_decimal(F.col("a"), AVERAGE_SCALE, 18)
    return rows.groupBy("business_id").agg(
        F.sum(w * F.col("s_stars")).alias("star_sum"),
        F.sum(F.when(F.col("n_stars") > 0, w * F.col("n_stars"))).alias("star_weight"),
        F.sum(w * F.col("s_useful")).alias("useful_sum"),
        F.sum(F.when(elite_known, (v * F.col("n")).cast("decimal(18,0)") * a)).alias("elite_sum"),
        F.sum(F.when(elite_known, v * F.col("n"))).alias("elite_weight"),
        F.count(F.when(k > 0, F.lit(1))).alias("elite_count"),
    )


def category_counts(bridge: DataFrame) -> DataFrame:
    """(business_id, c): number of bridge rows per business."""
    return bridge.groupBy("business_id").agg(F.count(F.lit(1)).alias("c"))


def fact_tendency(
    business: DataFrame,
    review: DataFrame,
    elite: DataFrame,
    bridge: DataFrame,
    weighted: bool = True,
) -> DataFrame:
    """One row per business with its three dimension ids and five review measures.

    The dimension ids are hashes of ``business_id``, so they are computed here rather than
    looked up; the two measure branches are aggregated by ``business_id`` before they are
    joined to the business rows."""
    measures = business_review_measures(review, elite, weighted)
    counts = category_counts(bridge)
    c = F.coalesce(F.col("c"), F.lit(0))
    multiplier = F.greatest(c, F.lit(1)) if weighted else F.lit(1)
    base = business.select(
        "business_id",
        F.col("name").alias("business_name"),
        "review_count",
        F.col("stars").alias("business_stars"),
    )
    joined = base.join(measures, "business_id", "left").join(counts, "business_id", "left")
    return joined.select(
        "business_id",
        "business_name",
        "review_count",
        "business_stars",
        service_id(F.col("business_id")).alias("service_id"),
        restaurant_id(F.col("business_id")).alias("restaurant_id"),
        accessibility_id(F.col("business_id")).alias("accessibility_id"),
        ratio(F.col("star_sum"), F.col("star_weight")).alias("average_stars"),
        (F.col("useful_sum") * multiplier).cast("bigint").alias("useful_reviews"),
        c.cast("bigint").alias("category_count"),
        ratio(F.col("elite_sum"), F.col("elite_weight")).alias("elite_average_stars"),
        F.coalesce(F.col("elite_count"), F.lit(0)).cast("bigint").alias("elite_count"),
    )


def business_review_activity(review: DataFrame, elite: DataFrame) -> DataFrame:
    """Per business, the review counts behind the state activity reports.

    Each review r stands for w_r = max(k_r, 1) rows of the business-review-elite join.
    Columns: reviews (dim_review rows), joined (Σ w), star_sum / star_weight (the fact's
    Σ w·stars and Σ w, so its average_stars can be derived in the same pass),
    useful_k / not_useful_k (Σ k over reviews voted useful exactly once / not at all),
    and for the elite rating means the sums Σ k·stars and Σ k over such reviews with
    known stars."""
    rows = weighted_author_sums(review, elite)
    k = F.col("k")
    elite_author = k > 0

    def elite_sum(column: str):
        return F.sum(F.when(elite_author, k * F.col(column)))

    w = F.greatest(k, F.lit(1))
    return rows.groupBy("business_id").agg(
        F.sum("n").alias("reviews"),
        F.sum(w * F.col("n")).alias("joined"),
        F.sum(w * F.col("s_stars")).alias("star_sum"),
        F.sum(F.when(F.col("n_stars") > 0, w * F.col("n_stars"))).alias("star_weight"),
        F.coalesce(F.sum(k * F.col("n_useful_1")), F.lit(0)).alias("useful_k"),
        F.coalesce(F.sum(k * F.col("n_useful_0")), F.lit(0)).alias("not_useful_k"),
        elite_sum("s_stars_1").alias("useful_star_sum"),
        F.sum(F.when(elite_author & (F.col("n_stars_1") > 0), k * F.col("n_stars_1"))).alias("useful_star_weight"),
        elite_sum("s_stars_0").alias("not_useful_star_sum"),
        F.sum(F.when(elite_author & (F.col("n_stars_0") > 0), k * F.col("n_stars_0"))).alias("not_useful_star_weight"),
    )
