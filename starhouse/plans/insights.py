"""Analyses beyond the dashboard: responses to visits, rankings, trends, words and category groups.

Each first reduces its rows to counts per value (day, rating, label), so that a business,
word or group holding a large share of all rows never reaches one task row by row.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import half_up_quotient, mean_of_units, ratio, units
from starhouse.functions.text import strip_ws
from starhouse.operators.dimensions import business_labels
from starhouse.plans.warehouse import Warehouse

RATING_SCALE = 4
_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def review_response_lag(checkins: DataFrame, review: DataFrame) -> DataFrame:
    """Per business with a check-in record: the days from each check-in to the next review.

    Both sides are counted per business and day before they meet, so the window that looks
    ahead holds at most one row per calendar day, however busy the business is. Times that
    cannot be read are counted in ``unreadable``. Records with one business id are added up."""
    pieces = checkins.select("business_id", F.explode(F.transform(F.split("date", ",", -1), strip_ws)).alias("piece"))
    day = F.when(F.col("piece").rlike(_TIME), F.col("piece").try_cast("timestamp_ntz")).cast("date")
    visits = pieces.groupBy("business_id", day.alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    reviewed = review.where("date is not null").select("business_id", F.col("date").alias("day")).distinct()
    days = visits.withColumn("review_day", F.lit(None).cast("date")).unionByName(
        reviewed.withColumn("visits", F.lit(0).cast("bigint")).withColumn("review_day", F.col("day"))
    )
    days = days.groupBy("business_id", "day").agg(F.sum("visits").alias("visits"), F.max("review_day").alias("review_day"))
    # From the last day backwards, the smallest review day so far is the next one.
    later = Window.partitionBy("business_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    lag = F.when(F.col("day").isNotNull(), F.datediff(F.min("review_day").over(later), "day"))
    lags = days.withColumn("lag", lag).where("visits > 0")
    followed = F.when(F.col("lag").isNotNull(), F.col("visits"))
    return lags.groupBy("business_id").agg(
        F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("visits"))), F.lit(0)).alias("checkins"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("visits"))), F.lit(0)).alias("unreadable"),
        F.coalesce(F.sum(followed), F.lit(0)).alias("followed"),
        ratio(F.sum(F.col("lag") * followed), F.sum(followed)).alias("mean_days"),
        F.percentile("lag", F.lit(0.5), F.col("visits")).alias("median_days"),
    )


def review_word_ratings(review: DataFrame) -> DataFrame:
    """Per word of the cleaned review texts, case ignored: the reviews using it and their mean stars."""
    words = F.array_distinct(F.split(F.lower("text"), " +"))
    used = review.select("stars", F.explode(words).alias("word")).where("word <> ''")
    return used.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), ratio(F.sum("stars"), F.count("stars")).alias("rating")
    )


def business_ranking(businesses: DataFrame, wh: Warehouse) -> DataFrame:
    """The place of each business among those of its state and trimmed category label.

    Places are worked out over the distinct ratings of a group, at most 40,001 of them with
    four decimals from 1 to 5, and then joined to the businesses. Equal ratings share a place."""
    rated = wh.tendency.select("business_id", units(F.col("average_stars"), RATING_SCALE).alias("r4"))
    # A label can be listed by most businesses, so it is joined by its rating as well.
    rows = (
        business_labels(businesses, trim=True)
        .join(wh.business.select("business_id", "state"), "business_id")
        .join(rated, "business_id", "left")
    )
    group = ["state", "category_name"]
    ratings = rows.groupBy(*group, "r4").agg(F.count("r4").alias("n"))
    whole = Window.partitionBy(*group)
    higher = whole.orderBy(F.desc_nulls_last("r4")).rowsBetween(Window.unboundedPreceding, -1)
    places = ratings.select(
        F.col("state").alias("p_state"),
        F.col("category_name").alias("p_category"),
        F.col("r4").alias("p_r4"),
        F.when(F.col("r4").isNotNull(), F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("place"),
        F.sum("n").over(whole).alias("rated"),
    )
    same = (
        F.col("state").eqNullSafe(F.col("p_state"))
        & (F.col("category_name") == F.col("p_category"))
        & F.col("r4").eqNullSafe(F.col("p_r4"))
    )
    rating = ratio(F.col("r4"), F.lit(10**RATING_SCALE)).alias("rating")
    return rows.join(places, same).select("business_id", *group, rating, "place", "rated")


def business_rating_trend(wh: Warehouse) -> DataFrame:
    """Per business with dated reviews: the slope of the least-squares line through its stars.

    The line follows from five sums per business, kept as exact whole numbers. The slope is in
    stars a year of 365.25 days, to 4 decimals; NULL where all reviews have one date."""
    points = wh.review.where("stars is not null and date is not null and business_id is not null").select(
        "business_id", "date", F.unix_date("date").cast("decimal(10,0)").alias("x"), F.col("stars").alias("y")
    )
    sums = points.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.sum(F.expr(e)).cast("decimal(38,0)").alias(n) for n, e in (("sx", "x"), ("sy", "y"), ("sxy", "x * y"), ("sxx", "x * x"))],
    )
    n = F.col("reviews").cast("decimal(38,0)")
    rise = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("decimal(38,0)") * F.lit(36525)
    run = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("decimal(38,0)") * F.lit(100)
    names = wh.business.select("business_id", F.col("name").alias("business_name"))
    return sums.join(names, "business_id").select(
        "business_id", "business_name", "reviews", "first_date", "last_date",
        half_up_quotient(rise, run, 4).alias("stars_per_year"),
    )


def _best_split(months: pd.Series) -> pd.DataFrame:
    """The month that parts each list of (month, reviews, stars) best, and what lies before it.

    The squared differences are least where (S1 * n - S * n1)^2 / (n1 * n2) is greatest. Python's
    whole numbers compare these fractions exactly, however many reviews there are."""
    found = []
    for listed in months:
        listed = sorted(listed, key=lambda m: m["month"])
        n, total = sum(int(m["n"]) for m in listed), sum(int(m["s"]) for m in listed)
        best, gain, size, n1, s1 = (None, None, None), 0, 1, 0, 0
        for month in listed:
            if n1:
                new_gain, new_size = (s1 * n - total * n1) ** 2, n1 * (n - n1)
                if new_gain * size > gain * new_size:
                    best, gain, size = (n1, s1, month["month"]), new_gain, new_size
            n1, s1 = n1 + int(month["n"]), s1 + int(month["s"])
        found.append(best)
    table = pd.DataFrame(found, columns=["before_reviews", "before_stars", "changed_from"], dtype=object)
    return table.astype({"before_reviews": "Int64", "before_stars": "Int64"})


def business_rating_shift(wh: Warehouse) -> DataFrame:
    """Per business with dated reviews: the month from which its stars differ most, and the means around it.

    Reviews are added up by month first, so a business has one list of its months, however many
    reviews it has. The month is NULL if all reviews are of one month or no split changes the mean."""
    rated = wh.review.where("stars is not null and date is not null").withColumn("month", F.trunc("date", "month").cast("date"))
    months = rated.groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").cast("bigint").alias("s"))
    listed = months.groupBy("business_id").agg(
        F.sum("n").alias("reviews"), F.sum("s").alias("stars"), F.collect_list(F.struct("month", "n", "s")).alias("months")
    )
    best_split = F.pandas_udf(_best_split, "before_reviews bigint, before_stars bigint, changed_from date")
    split = listed.join(wh.business.select("business_id"), "business_id").withColumn("best", best_split("months"))
    before, stars = F.col("best.before_reviews"), F.col("best.before_stars")
    return split.select(
        "business_id", "reviews", "best.changed_from",
        ratio(stars, before).alias("stars_before"),
        ratio(F.col("stars") - stars, F.col("reviews") - before).alias("stars_after"),
    )


def labels_above(parents: DataFrame, folder: str) -> DataFrame:
    """(label, above): every label with itself and all labels above it, through any number of levels.

    Each pass joins the pairs with themselves, so paths double in length and a hierarchy of a
    thousand levels takes ten passes; labels that lead back to themselves add no pair and end it.
    Passes are written to new folders under ``folder``, which keeps their plans short."""
    spark = parents.sparkSession
    itself = parents.select(F.col("category_name").alias("label"), F.col("category_name").alias("above"))
    listed = parents.where("parent_name is not null").select(F.col("category_name").alias("label"), F.col("parent_name").alias("above"))
    pairs, known, count = itself.unionByName(listed).distinct(), -1, 0
    target = f"{folder.rstrip('/')}/labels-{uuid.uuid4().hex}"
    step = 0
    while count != known:
        pairs.write.parquet(f"{target}/{step}")
        stored = spark.read.parquet(f"{target}/{step}")
        known, count = count, stored.count()
        onward = stored.select(F.col("label").alias("above"), F.col("above").alias("further"))
        longer = stored.join(onward, "above").select("label", F.col("further").alias("above"))
        pairs, step = stored.unionByName(longer).distinct(), step + 1
    return stored


def rating_by_category_group(businesses: DataFrame, parents: DataFrame, wh: Warehouse, folder: str) -> DataFrame:
    """Businesses and their mean rating per top-level category group.

    Groups are the labels listed without a parent. A business counts once in every group that a
    label of it lies under, or in the NULL group if there is none."""
    groups = parents.where("parent_name is null").select(F.col("category_name").alias("above")).distinct()
    group_of = labels_above(parents, folder).join(groups, "above").select(
        F.col("label").alias("category_name"), F.col("above").alias("category_group")
    )
    member = business_labels(businesses, trim=True).join(group_of, "category_name").select("business_id", "category_group").distinct()
    rated = wh.tendency.select("business_id", units(F.col("average_stars"), RATING_SCALE).alias("r4"))
    return rated.join(member, "business_id", "left").groupBy("category_group").agg(
        F.count(F.lit(1)).alias("businesses"),
        mean_of_units(F.sum("r4"), F.count("r4"), RATING_SCALE).alias("rating"),
    )
