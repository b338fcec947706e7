"""Dimension and bridge builders: raw inputs in, warehouse tables out.

All builders are narrow (map-only) transformations of one input except ``dim_category``
(one aggregation on the label), ``dim_elite`` (one join) and ``dim_review`` (a join to
the elite authors and one aggregation on ``review_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import category_labels, lenient_flag, letters_only, surrogate_key, unquote_wifi
from starhouse.sources.schemas import ACCESSIBILITY_FLAGS, RESTAURANT_FLAGS, SERVICE_FLAGS, WEEKDAYS, WIFI

BUSINESS_FIELDS = (
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "review_count",
    "stars",
    "is_open",
    "latitude",
    "longitude",
)

# Namespaces of the hashed surrogate keys.
CATEGORY_NS = "category"
SERVICE_NS = "service"
ACCESSIBILITY_NS = "accessibility"
RESTAURANT_NS = "restaurant"

REVIEW_COLUMNS = ("review_id", "user_id", "year", "business_id", "stars", "useful", "text", "date")

# Texts of this many characters or more are left out of the review table.
MAX_TEXT_CHARS = 4000


def category_id(label: Column) -> Column:
    """Id of a category label; equal labels get equal ids in every table and run."""
    return surrogate_key(label, CATEGORY_NS)


def service_id(business_id: Column) -> Column:
    return surrogate_key(business_id, SERVICE_NS)


def accessibility_id(business_id: Column) -> Column:
    return surrogate_key(business_id, ACCESSIBILITY_NS)


def restaurant_id(business_id: Column) -> Column:
    return surrogate_key(business_id, RESTAURANT_NS)


def dim_business(businesses: DataFrame) -> DataFrame:
    """Eleven listed fields unchanged, plus one text column per weekday from ``hours``."""
    return businesses.select(*BUSINESS_FIELDS, *[F.col(f"hours.{day}").alias(day) for day in WEEKDAYS])


def business_labels(businesses: DataFrame, trim: bool = False) -> DataFrame:
    """(business_id, category_name), one row per distinct label a business lists.

    ``business_id`` is unique in the input, so removing repeats inside each row's label
    array already yields distinct pairs: no shuffle is needed."""
    labels = F.array_distinct(category_labels(F.col("categories"), trim))
    return businesses.where(F.col("business_id").isNotNull()).select(
        "business_id", F.explode(labels).alias("category_name")
    )


def dim_category(businesses: DataFrame, trim: bool = False) -> DataFrame:
    """One row per distinct label (exact text; trimmed with ``trim``) and its id.

    The distinct runs as a partial aggregation before the shuffle, so a label listed by
    millions of businesses costs one row per map task."""
    labels = businesses.select(F.explode(category_labels(F.col("categories"), trim)).alias("category_name"))
    return labels.distinct().select(category_id(F.col("category_name")).alias("category_id"), "category_name")


def bridge_business_category(businesses: DataFrame, trim: bool = False) -> DataFrame:
    """Distinct (business_id, category_id) pairs; the id is computed from the label, so
    no join to the category dimension is needed."""
    return business_labels(businesses, trim).select(
        "business_id", category_id(F.col("category_name")).alias("category_id")
    )


def _attr(name: str) -> Column:
    return F.col(f"attributes.{name}")


def dim_service(businesses: DataFrame) -> DataFrame:
    """Three service flags (unknown is false) and the unquoted WiFi level; one row per business."""
    flags = [F.coalesce(lenient_flag(_attr(n)), F.lit(False)).alias(n) for n in SERVICE_FLAGS]
    return businesses.select(
        "business_id",
        *flags,
        unquote_wifi(_attr(WIFI)).alias("Wifi"),
        service_id(F.col("business_id")).alias("service_id"),
    )


def dim_accessibility(businesses: DataFrame) -> DataFrame:
    """Three accessibility flags, unknown is false; one row per business."""
    flags = [F.coalesce(lenient_flag(_attr(n)), F.lit(False)).alias(n) for n in ACCESSIBILITY_FLAGS]
    return businesses.select("business_id", *flags, accessibility_id(F.col("business_id")).alias("accessibility_id"))


def dim_restaurant(businesses: DataFrame) -> DataFrame:
    """Price tier and five restaurant flags read as booleans; unknown stays NULL, and the
    price tier follows the same rule (1 is true, 0 false, 2 to 4 unknown)."""
    flags = [lenient_flag(_attr(n)).alias(n) for n in RESTAURANT_FLAGS]
    return businesses.select("business_id", *flags, restaurant_id(F.col("business_id")).alias("restaurant_id"))


def dim_checkin(checkins: DataFrame) -> DataFrame:
    """Each check-in record unchanged plus a unique 64-bit ``checkin_id``.

    ``monotonically_increasing_id`` is unique without a shuffle; its values depend on the
    partitioning, which is fine because nothing else refers to this id."""
    return checkins.select("business_id", "date", F.monotonically_increasing_id().alias("checkin_id"))


def dim_elite(elite_years: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Each elite year of a known reviewer with the reviewer's average stars and useful
    votes. Repeated elite rows stay; years are kept as given."""
    users = reviewers.select("user_id", "average_stars", "useful")
    return elite_years.join(users, "user_id", "inner").select("user_id", "year", "average_stars", "useful")


def elite_first_year(elite_years: DataFrame) -> DataFrame:
    """(user_id, year): each elite author once, with the smallest elite year."""
    return elite_years.groupBy("user_id").agg(F.min("year").alias("year"))


def nulls_last_key(*columns: str) -> Column:
    """A struct that orders rows by ``columns`` ascending with NULLs last, for min/max."""
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"{name}__null"), F.col(name).alias(name)]
    return F.struct(*fields)


def elite_review_candidates(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Source reviews that pass the review-table filters, cleaned, before the one-row-per-id
    step: the author is elite in some year, the text is not NULL and under the length limit.

    The length test runs on the raw text: cleaning maps each character to one character,
    so the length is the same and rows can be dropped before the regex runs."""
    kept = reviews.where(F.col("text").isNotNull() & (F.length("text") < MAX_TEXT_CHARS))
    return kept.join(elite_first_year(elite_years), "user_id", "inner").select(
        "review_id",
        "user_id",
        "year",
        "business_id",
        "stars",
        "useful",
        letters_only(F.col("text")).alias("text"),
        F.to_date("date").alias("date"),
    )


def waiting_reviews(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Reviews that would enter the review table if their author became elite, cleaned and without a year."""
    authors = elite_years.select("user_id").distinct()
    waiting = reviews.where(F.col("text").isNotNull() & (F.length("text") < MAX_TEXT_CHARS) & F.col("user_id").isNotNull())
    cleaned = {"text": letters_only(F.col("text")), "date": F.to_date("date")}
    return waiting.join(authors, "user_id", "left_anti").select(
        *[cleaned.get(c, F.col(c)).alias(c) for c in REVIEW_COLUMNS if c != "year"]
    )


SURVIVOR_ORDER = ("user_id", "year", "business_id", "stars", "useful", "text", "date")


def keep_one_per_review(candidates: DataFrame, order: tuple[str, ...] = SURVIVOR_ORDER) -> DataFrame:
    """One row per review_id: the smallest by ``order``, ascending, NULLs last.

    ``min`` of an ordering struct is an ordinary aggregate with a map-side partial step, so
    a review_id repeated many times is reduced before the shuffle."""
    best = candidates.groupBy("review_id").agg(F.min(nulls_last_key(*order)).alias("best"))
    return best.select("review_id", *[F.col(f"best.{c}").alias(c) for c in order])


def dim_review(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Reviews by ever-elite authors, text reduced to letters and spaces, texts of 4000
    characters or more dropped, one row per review_id."""
    return keep_one_per_review(elite_review_candidates(reviews, elite_years)).select(*REVIEW_COLUMNS)


def review_ratings(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """The rows of :func:`dim_review` without text and date, which are then never shuffled.

    Text and date come last in SURVIVOR_ORDER, so the other values of the smallest row are
    the smallest without them."""
    candidates = elite_review_candidates(reviews, elite_years)
    ratings = keep_one_per_review(candidates, SURVIVOR_ORDER[:5])
    return ratings.select(*[c for c in REVIEW_COLUMNS if c not in ("text", "date")])
