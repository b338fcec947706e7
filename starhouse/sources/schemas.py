"""Declared schemas of the five raw inputs and of the nine warehouse tables' keys.

Declaring the schema avoids an inference pass over the input, fixes the types, and lets
Parquet readers prune nested fields: only the attributes and hours the warehouse uses are
read. A field missing from a record reads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Attribute names, grouped by the dimension that reads them.
SERVICE_FLAGS = ("ByAppointmentOnly", "OutdoorSeating", "BusinessAcceptsCreditCards")
ACCESSIBILITY_FLAGS = ("GoodForKids", "WheelchairAccessible", "BikeParking")
RESTAURANT_FLAGS = (
    "RestaurantsPriceRange2",
    "RestaurantsGoodForGroups",
    "RestaurantsTakeOut",
    "RestaurantsReservations",
    "RestaurantsDelivery",
    "RestaurantsTableService",
)
WIFI = "WiFi"
PARSED_ATTRIBUTES = SERVICE_FLAGS + (WIFI,) + ACCESSIBILITY_FLAGS + RESTAURANT_FLAGS


def _strings(names) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


BUSINESSES = StructType(
    _strings(["business_id", "name", "address", "city", "state", "postal_code"])
    + [
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("stars", DoubleType(), True),
        StructField("review_count", LongType(), True),
        StructField("is_open", LongType(), True),
        StructField("attributes", StructType(_strings(PARSED_ATTRIBUTES)), True),
        StructField("categories", StringType(), True),
        StructField("hours", StructType(_strings(WEEKDAYS)), True),
    ]
)

CHECKINS = StructType(_strings(["business_id", "date"]))

REVIEWERS = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("average_stars", DoubleType(), True),
        StructField("useful", IntegerType(), True),
    ]
)

ELITE_YEARS = StructType([StructField("user_id", StringType(), True), StructField("year", IntegerType(), True)])

REVIEWS = StructType(
    _strings(["review_id", "user_id", "business_id"])
    + [
        StructField("stars", IntegerType(), True),
        StructField("useful", IntegerType(), True),
        StructField("text", StringType(), True),
        StructField("date", TimestampNTZType(), True),
    ]
)

# A label and one of its parents, or none for a top-level group.
CATEGORY_PARENTS = StructType(_strings(["category_name", "parent_name"]))

SOURCE_SCHEMAS = {
    "businesses": BUSINESSES,
    "checkins": CHECKINS,
    "reviewers": REVIEWERS,
    "elite_years": ELITE_YEARS,
    "reviews": REVIEWS,
}

# Declared keys of the warehouse tables, in declaration order.
PRIMARY_KEYS = (
    ("business", ("business_id",)),
    ("category", ("category_id",)),
    ("business_category", ("business_id", "category_id")),
    ("service", ("service_id",)),
    ("accessibility", ("accessibility_id",)),
    ("restaurant", ("restaurant_id",)),
    ("elite", ("user_id", "year")),
    ("review", ("review_id",)),
    ("tendency", ("business_id", "service_id", "restaurant_id", "accessibility_id")),
)

# (child table, key column, parent table); the parent column has the same name.
FOREIGN_KEYS = (
    ("business_category", "business_id", "business"),
    ("business_category", "category_id", "category"),
    ("review", "business_id", "business"),
    ("review", "user_id", "elite"),
    ("tendency", "business_id", "business"),
    ("tendency", "accessibility_id", "accessibility"),
    ("tendency", "restaurant_id", "restaurant"),
    ("tendency", "service_id", "service"),
)

WAREHOUSE_TABLES = (
    "category",
    "business",
    "business_category",
    "service",
    "accessibility",
    "restaurant",
    "review",
    "elite",
    "tendency",
)
