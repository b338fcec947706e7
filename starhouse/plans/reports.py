"""Dashboard reports over the warehouse.

Every report is a function of a :class:`~starhouse.plans.warehouse.Warehouse` (plus at
most one parameter) that returns a DataFrame. Conventions:

* "rating" is the fact's ``average_stars`` as stored, i.e. rounded half-up to 4 decimals;
  means of ratings are computed exactly on 1e-4 units and then rounded half away from
  zero, so half-way cases do not depend on floating-point summation order;
* sorted reports spell out where NULLs go;
* reports that must always return a fixed set of rows aggregate every class in one pass
  and then unpivot, so an empty class still yields its row (with a NULL value).

Reports over reviews aggregate per business first and join business attributes after,
which keeps a business holding a large share of all reviews from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import half_up_quotient, mean_of_units, ratio, units
from starhouse.operators.facts import business_review_activity
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import RESTAURANT_FLAGS, SERVICE_FLAGS

RATING_SCALE = 4
SUMMARY_VIEW = "BusinessReviewSummary"


def _rating_units() -> Column:
    """The stored 4-decimal rating of a fact row, in 1e-4 units."""
    return units(F.col("average_stars"), RATING_SCALE)


def _whole(unit_value: Column) -> Column:
    """A 4-decimal value in 1e-4 units, rounded half away from zero to an integer."""
    return half_up_quotient(unit_value, F.lit(10**RATING_SCALE), 0).cast("int")


def _listed(wh: Warehouse) -> DataFrame:
    """The fact's columns copied one to one from the business table (one fact row per
    business), read from the business table so the review pipeline is not planned."""
    return wh.business.select("business_id", F.col("name").alias("business_name"), "review_count", "state")


def _rated(wh: Warehouse, *extra: str) -> DataFrame:
    return wh.tendency.select("business_id", *extra, _rating_units().alias("r4"))


def _mean_r4(digits: int | None = None, condition: Column | None = None) -> Column:
    r4 = F.col("r4") if condition is None else F.when(condition, F.col("r4"))
    return mean_of_units(F.sum(r4), F.count(r4), RATING_SCALE, digits)


def card_acceptance_by_rating(wh: Warehouse) -> DataFrame:
    """Per whole-number rating: businesses accepting and refusing credit cards."""
    t = wh.tendency.select("service_id", _rating_units().alias("r4"))
    s = wh.service.select("service_id", F.col("BusinessAcceptsCreditCards").alias("cards"))
    joined = t.join(s, "service_id")
    return (
        joined.groupBy(_whole(F.col("r4")).alias("rating"))
        .agg(
            F.count(F.when(F.col("cards"), F.lit(1))).alias("accepts"),
            F.count(F.when(~F.col("cards"), F.lit(1))).alias("refuses"),
        )
        .orderBy(F.asc_nulls_last("rating"))
    )


def rating_by_category(wh: Warehouse) -> DataFrame:
    """Mean rating per category label as a whole number, best first."""
    per_category = (
        wh.business_category.join(_rated(wh), "business_id")
        .groupBy("category_id")
        .agg(F.sum("r4").alias("s"), F.count("r4").alias("n"))
    )
    named = per_category.join(wh.category, "category_id")
    return named.select(
        "category_name", mean_of_units(F.col("s"), F.col("n"), RATING_SCALE, 0).cast("int").alias("rating")
    ).orderBy(F.desc_nulls_first("rating"), F.asc("category_name"))


def category_rating_points(wh: Warehouse, category_id: int) -> DataFrame:
    """Distinct (whole-number rating, listed review count) pairs of one category's businesses."""
    members = wh.business_category.where(F.col("category_id") == F.lit(category_id)).select("business_id")
    t = wh.tendency.join(members, "business_id", "left_semi")
    return (
        t.select(_whole(_rating_units()).alias("rating"), "review_count")
        .distinct()
        .orderBy(F.asc_nulls_last("rating"), F.asc("review_count"))
    )


def category_rating_points_all(wh: Warehouse) -> DataFrame:
    """The rating/review-count pairs of every category at once."""
    t = wh.tendency.select("business_id", _whole(_rating_units()).alias("rating"), "review_count")
    pairs = wh.business_category.join(t, "business_id").select("category_id", "rating", "review_count").distinct()
    return pairs.join(wh.category, "category_id").select("category_id", "category_name", "rating", "review_count")


def rating_by_state(wh: Warehouse) -> DataFrame:
    """Mean rating per state to one decimal, best first; the NULL state is a group."""
    joined = _rated(wh).join(wh.business.select("business_id", "state"), "business_id")
    return (
        joined.groupBy("state")
        .agg(_mean_r4(1).alias("rating"))
        .orderBy(F.desc_nulls_first("rating"), F.asc_nulls_last("state"))
    )


def state_business_count(wh: Warehouse, state: str) -> DataFrame:
    """Number of businesses in one state (0 when none); always one row."""
    return _listed(wh).where(F.col("state") == F.lit(state)).agg(F.count(F.lit(1)).alias("businesses"))


def state_avg_review_count(wh: Warehouse, state: str) -> DataFrame:
    """Mean listed review count in one state, unrounded; always one row."""
    return (
        _listed(wh)
        .where(F.col("state") == F.lit(state))
        .agg(ratio(F.sum("review_count"), F.count("review_count")).alias("avg_reviews"))
    )


def state_elite_members(wh: Warehouse, state: str) -> DataFrame:
    """Businesses in one state and their mean number of distinct elite reviewers."""
    in_state = wh.business.where(F.col("state") == F.lit(state)).select("business_id")
    return wh.tendency.join(in_state, "business_id", "left_semi").agg(
        F.count(F.lit(1)).alias("businesses"),
        ratio(F.sum("elite_count"), F.count("elite_count")).alias("avg_elite_members"),
    )


def state_drilldown(wh: Warehouse) -> DataFrame:
    """The three drill-down figures for every non-NULL state at once."""
    states = wh.business.where(F.col("state").isNotNull()).select("business_id", "state")
    return (
        wh.tendency.join(states, "business_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            ratio(F.sum("review_count"), F.count("review_count")).alias("avg_reviews"),
            ratio(F.sum("elite_count"), F.count("elite_count")).alias("avg_elite_members"),
        )
    )


def _review_months(review: DataFrame) -> DataFrame:
    return review.select(
        "business_id", F.year("date").alias("year"), F.month("date").alias("month"), "stars"
    )


def _monthly_mean() -> Column:
    return half_up_quotient(F.sum("stars"), F.count("stars"), 2).alias("rating")


def monthly_rating(wh: Warehouse, business_name: str) -> DataFrame:
    """Monthly mean review stars (2 decimals) of every business with the given name."""
    named = _listed(wh).where(F.col("business_name") == F.lit(business_name)).select("business_id", "business_name")
    joined = _review_months(wh.review).join(named, "business_id")
    return (
        joined.groupBy("business_id", "business_name", "year", "month")
        .agg(_monthly_mean())
        .orderBy(F.asc_nulls_last("business_id"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def monthly_rating_all(wh: Warehouse) -> DataFrame:
    """Monthly mean review stars of every business; reviews are aggregated per
    (business, month) before the business names are joined."""
    per_month = (
        _review_months(wh.review.where(F.col("business_id").isNotNull()))
        .groupBy("business_id", "year", "month")
        .agg(_monthly_mean())
    )
    names = _listed(wh).select("business_id", "business_name")
    return per_month.join(names, "business_id").select("business_id", "business_name", "year", "month", "rating")


def rating_by_wheelchair_access(wh: Warehouse) -> DataFrame:
    """Mean listed stars with and without wheelchair access, as whole numbers; one row."""
    access = wh.accessibility.select("business_id", "WheelchairAccessible")
    joined = wh.business.select("business_id", units(F.col("stars"), RATING_SCALE).alias("s")).join(
        access, "business_id", "left"
    )
    yes = F.coalesce(F.col("WheelchairAccessible"), F.lit(False))

    def mean(cond: Column) -> Column:
        value = F.when(cond, F.col("s"))
        return mean_of_units(F.sum(value), F.count(value), RATING_SCALE, 0).cast("int")

    return joined.agg(mean(yes).alias("accessible"), mean(~yes).alias("not_accessible"))


def rating_by_service_count(wh: Warehouse) -> DataFrame:
    """Mean rating by number of true service flags (0-3), most services first."""
    count = sum((F.col(n).cast("int") for n in SERVICE_FLAGS), F.lit(0))
    services = wh.service.select("business_id", count.alias("services"))
    return (
        _rated(wh)
        .join(services, "business_id")
        .groupBy("services")
        .agg(_mean_r4().alias("rating"))
        .orderBy(F.desc("services"))
    )


WIFI_OFFERS = ("paid", "no", "free")


def _wifi(wh: Warehouse) -> DataFrame:
    return wh.service.where(F.col("Wifi").isin(*WIFI_OFFERS)).select("business_id", F.col("Wifi").alias("wifi"))


def rating_by_wifi(wh: Warehouse) -> DataFrame:
    """Mean rating for each WiFi offer (paid, no, free), unrounded."""
    return _rated(wh).join(_wifi(wh), "business_id").groupBy("wifi").agg(_mean_r4().alias("rating"))


def reviews_by_wifi(wh: Warehouse) -> DataFrame:
    """Mean listed review count for each WiFi offer, as a whole number."""
    return (
        _listed(wh)
        .join(_wifi(wh), "business_id")
        .groupBy("wifi")
        .agg(half_up_quotient(F.sum("review_count"), F.count("review_count"), 0).cast("bigint").alias("avg_reviews"))
    )


def _unpivot(one_row: DataFrame, label_column: str, value_column: str) -> DataFrame:
    """Turn a one-row frame of labelled values into one row per label, NULLs kept."""
    return one_row.unpivot([], one_row.columns, label_column, value_column)


def _business_types(wh: Warehouse, businesses: DataFrame) -> DataFrame:
    flags = [F.coalesce(F.col(n), F.lit(False)) for n in RESTAURANT_FLAGS]
    any_true = flags[0]
    for f in flags[1:]:
        any_true = any_true | f
    all_false = F.lit(True)
    for n in RESTAURANT_FLAGS:
        all_false = all_false & F.coalesce(~F.col(n), F.lit(False))
    r = wh.restaurant.select("business_id", any_true.alias("restaurant"), all_false.alias("other"))
    return businesses.join(r, "business_id")


def rating_by_business_type(wh: Warehouse) -> DataFrame:
    """Mean rating (1 decimal) of restaurants and of non-restaurants; always two rows."""
    one = _business_types(wh, _rated(wh)).agg(
        _mean_r4(1, F.col("restaurant")).alias("Restaurant"),
        _mean_r4(1, F.col("other")).alias("Non-Restaurant"),
    )
    return _unpivot(one, "business_type", "rating")


def reviews_by_business_type(wh: Warehouse) -> DataFrame:
    """Mean listed review count of restaurants and of non-restaurants; always two rows."""

    def mean(cond: str) -> Column:
        value = F.when(F.col(cond), F.col("review_count"))
        return ratio(F.sum(value), F.count(value))

    one = _business_types(wh, _listed(wh)).agg(
        mean("restaurant").alias("Restaurant"), mean("other").alias("Non-Restaurant")
    )
    return _unpivot(one, "business_type", "avg_reviews")


WEEKEND_CLASSES = ("Ouvert", "Fermé", "Samedi Seulement")


def rating_by_weekend_opening(wh: Warehouse) -> DataFrame:
    """Mean rating (1 decimal) for businesses open both weekend days, neither, or
    Saturday only; always three rows."""
    sat = F.col("Saturday").isNotNull()
    sun = F.col("Sunday").isNotNull()
    joined = _rated(wh).join(wh.business.select("business_id", "Saturday", "Sunday"), "business_id")
    one = joined.agg(
        _mean_r4(1, sat & sun).alias(WEEKEND_CLASSES[0]),
        _mean_r4(1, ~sat & ~sun).alias(WEEKEND_CLASSES[1]),
        _mean_r4(1, sat & ~sun).alias(WEEKEND_CLASSES[2]),
    )
    return _unpivot(one, "weekend", "rating")


def yearly_reviews(wh: Warehouse, state: str) -> DataFrame:
    """Warehouse reviews per year for the businesses of one state."""
    in_state = wh.business.where(F.col("state") == F.lit(state)).select("business_id")
    reviews = wh.review.join(in_state, "business_id", "left_semi")
    return (
        reviews.groupBy(F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select("reviews", "year", F.lit(state).alias("state"))
        .orderBy(F.asc_nulls_last("year"))
    )


def yearly_reviews_by_state(wh: Warehouse) -> DataFrame:
    """Warehouse reviews per (state, year) for every non-NULL state; reviews are counted
    per (business, year) before the states are joined."""
    per_business = (
        wh.review.where(F.col("business_id").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    states = wh.business.where(F.col("state").isNotNull()).select("business_id", "state")
    return (
        per_business.join(states, "business_id")
        .groupBy("state", "year")
        .agg(F.sum("n").alias("reviews"))
    )


def _state_activity(wh: Warehouse) -> DataFrame:
    """Business rows (each has exactly one fact row) with state, stored rating (r4) and
    their review activity.

    The rating is derived from the activity's star sums, exactly as the fact derives
    its average_stars, so the reviews are aggregated once for both."""
    activity = business_review_activity(wh.ratings, wh.elite).withColumn(
        "r4", units(ratio(F.col("star_sum"), F.col("star_weight")), RATING_SCALE)
    )
    return wh.business.select("business_id", "state").join(activity, "business_id", "left")


def _joined_rows() -> Column:
    """Rows a business contributes to the business-review-elite join (1 without reviews)."""
    return F.coalesce(F.col("joined"), F.lit(1))


def elite_rating_by_state(wh: Warehouse) -> DataFrame:
    """Per non-NULL state: mean rating over joined rows, and mean elite review stars of
    reviews voted useful exactly once and not at all, weighted by elite rows."""
    rows = _state_activity(wh).where(F.col("state").isNotNull())
    j = _joined_rows()
    return rows.groupBy("state").agg(
        mean_of_units(
            F.sum(F.when(F.col("r4").isNotNull(), j * F.col("r4"))),
            F.sum(F.when(F.col("r4").isNotNull(), j)),
            RATING_SCALE,
        ).alias("business_rating"),
        ratio(F.sum("useful_star_sum"), F.sum("useful_star_weight")).alias("useful_rating"),
        ratio(F.sum("not_useful_star_sum"), F.sum("not_useful_star_weight")).alias("not_useful_rating"),
    )


def elite_reviews_by_state(wh: Warehouse) -> DataFrame:
    """Per state (NULL a group): joined rows and elite review counts for useful once and
    not useful; only states with a review and some elite activity."""
    rows = _state_activity(wh)
    agg = rows.groupBy("state").agg(
        F.sum(_joined_rows()).alias("joined_rows"),
        F.coalesce(F.sum("useful_k"), F.lit(0)).alias("useful_reviews"),
        F.coalesce(F.sum("not_useful_k"), F.lit(0)).alias("not_useful_reviews"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
    )
    keep = (F.col("reviews") > 0) & (F.col("useful_reviews") + F.col("not_useful_reviews") > 0)
    return agg.where(keep).select(
        "state",
        F.col("joined_rows").cast("bigint"),
        F.col("useful_reviews").cast("bigint"),
        F.col("not_useful_reviews").cast("bigint"),
    )


def state_review_summary(wh: Warehouse) -> DataFrame:
    """Review activity per state over businesses with a fact row, no filter."""
    rows = _state_activity(wh)
    return rows.groupBy("state").agg(
        F.sum(_joined_rows()).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum("useful_k"), F.lit(0)).cast("bigint").alias("useful_reviews"),
        F.coalesce(F.sum("not_useful_k"), F.lit(0)).cast("bigint").alias("not_useful_reviews"),
        F.coalesce(F.sum("joined"), F.lit(0)).cast("bigint").alias("total_reviews"),
    )


def business_review_summary(wh: Warehouse) -> DataFrame:
    """:func:`state_review_summary`, also registered as the temporary view ``BusinessReviewSummary``."""
    summary = state_review_summary(wh)
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary.sparkSession.table(SUMMARY_VIEW)


def state_category_cube(wh: Warehouse) -> DataFrame:
    """Mean listed stars over CUBE(state, category): per pair, per state, per category
    and overall; NULL labels read 'Total' and 'All Categories'.

    The cube runs on category ids and the names are attached to the aggregated rows."""
    rows = wh.business.select("business_id", "state", units(F.col("stars"), RATING_SCALE).alias("s")).join(
        wh.business_category, "business_id"
    )
    cube = rows.cube("state", "category_id").agg(F.sum("s").alias("s"), F.count("s").alias("n"))
    named = cube.join(wh.category, "category_id", "left")
    return named.select(
        F.coalesce(F.col("state"), F.lit("Total")).alias("state"),
        F.coalesce(F.col("category_name"), F.lit("All Categories")).alias("category"),
        mean_of_units(F.col("s"), F.col("n"), RATING_SCALE).alias("average_stars"),
    )


def checkin_activity(checkins: DataFrame, business: DataFrame) -> DataFrame:
    """Check-ins per business and calendar month, for businesses of the warehouse.

    Each check-in record holds its times as one ``YYYY-MM-DD HH:MM:SS`` list joined by
    ", "; the list is exploded and counted per (business, year, month) with a map-side
    partial aggregation, so a business with a very long list is reduced before the
    shuffle. Times that do not parse are counted in a row without year and month."""
    times = checkins.select(
        "business_id", F.explode(F.split(F.col("date"), ",")).alias("t")
    ).select("business_id", F.try_to_timestamp(F.trim(F.col("t")), F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"))
    per_month = (
        times.where(F.col("business_id").isNotNull())
        .groupBy("business_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("checkins"))
    )
    return per_month.join(business.select("business_id"), "business_id", "left_semi")


def elite_year_activity(wh: Warehouse) -> DataFrame:
    """Per elite year: distinct members elite that year, the warehouse reviews they wrote
    in that calendar year, and those reviews' mean stars (2 decimals, NULL when none).

    Reviews are counted per (author, year) before the membership join, so a prolific
    author is reduced map-side; repeated elite rows count a member once."""
    members = wh.elite.select("user_id", "year").distinct()
    written = (
        wh.review.where(F.col("date").isNotNull())
        .groupBy("user_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c"))
    )
    joined = members.join(written, ["user_id", "year"], "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("elite_members"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        half_up_quotient(F.sum("s"), F.sum("c"), 2).alias("rating"),
    )


def category_share_by_state(trimmed: Warehouse) -> DataFrame:
    """Per non-NULL state and category label: businesses of the state listing the label
    and their share of all the state's businesses. Takes a warehouse built with trimmed
    labels, so ' Food' and 'Food' are one category."""
    states = trimmed.business.where(F.col("state").isNotNull()).select("business_id", "state")
    totals = states.groupBy("state").agg(F.count(F.lit(1)).alias("total"))
    per_label = (
        states.join(trimmed.business_category, "business_id")
        .groupBy("state", "category_id")
        .agg(F.count(F.lit(1)).alias("businesses"))
    )
    return (
        per_label.join(totals, "state")
        .join(trimmed.category, "category_id")
        .select(
            "state",
            F.col("category_name").alias("category"),
            "businesses",
            ratio(F.col("businesses"), F.col("total")).alias("share"),
        )
    )


def checkin_review_ratio(checkins: DataFrame, wh: Warehouse) -> DataFrame:
    """Per business and month: check-ins and warehouse reviews side by side (0 where a
    month has only one of them), for businesses of the warehouse. Both sides are
    aggregated per (business, year, month) before the full outer join."""
    visits = checkin_activity(checkins, wh.business)
    reviews = (
        _review_months(wh.review.where(F.col("business_id").isNotNull() & F.col("date").isNotNull()))
        .groupBy("business_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .join(wh.business.select("business_id"), "business_id", "left_semi")
    )
    return visits.join(reviews, ["business_id", "year", "month"], "full").select(
        "business_id",
        "year",
        "month",
        F.coalesce(F.col("checkins"), F.lit(0)).alias("checkins"),
        F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews"),
    )
