"""A small hand-built warehouse input with the edge cases of the load.

All names, ids and texts are made up for the tests."""

from datetime import datetime

from starhouse.sources.files import Sources
from starhouse.sources.schemas import BUSINESSES, CHECKINS, ELITE_YEARS, REVIEWERS, REVIEWS

ATTRS = (
    "ByAppointmentOnly",
    "OutdoorSeating",
    "BusinessAcceptsCreditCards",
    "WiFi",
    "GoodForKids",
    "WheelchairAccessible",
    "BikeParking",
    "RestaurantsPriceRange2",
    "RestaurantsGoodForGroups",
    "RestaurantsTakeOut",
    "RestaurantsReservations",
    "RestaurantsDelivery",
    "RestaurantsTableService",
)


def _attrs(**values):
    return tuple(values.get(a) for a in ATTRS)


def _hours(saturday=None, sunday=None):
    return (None, None, None, None, None, saturday, sunday)


BUSINESS_ROWS = [
    (
        "b1", "Alpha", None, None, "AZ", None, None, None, 4.5, 10, 1,
        _attrs(ByAppointmentOnly="False", OutdoorSeating="True", BusinessAcceptsCreditCards="True",
               WheelchairAccessible="True", RestaurantsTakeOut="True", WiFi="u'free'", RestaurantsPriceRange2="2"),
        "Food, Bars", _hours("9:0-17:0", "9:0-17:0"),
    ),
    (
        "b2", "Beta", None, None, "AZ", None, None, None, 3.0, 4, 1,
        _attrs(BusinessAcceptsCreditCards="False", WheelchairAccessible="None", WiFi="'no'", RestaurantsPriceRange2="1"),
        "Bars, Food", _hours("9:0-17:0", None),
    ),
    ("b3", "Gamma", None, None, "NV", None, None, None, 2.0, 7, 1, None, None, None),
    (
        "b4", "Alpha", None, None, None, None, None, None, 5.0, 2, 1,
        _attrs(WiFi="None", RestaurantsPriceRange2="0", RestaurantsGoodForGroups="False", RestaurantsTakeOut="False",
               RestaurantsReservations="False", RestaurantsDelivery="False", RestaurantsTableService="False"),
        "Food", _hours(None, "9:0-17:0"),
    ),
]

USER_ROWS = [("u1", 4.0, 10), ("u2", 3.0, 5), ("u4", 2.0, 1)]
ELITE_ROWS = [("u1", 2019), ("u1", 2020), ("u2", 2020), ("u3", 2020)]
REVIEW_ROWS = [
    ("r1", "u1", "b1", 5, 1, "Très bon!", datetime(2020, 1, 15, 10, 0)),
    ("r2", "u2", "b1", 2, 0, "ok", datetime(2020, 1, 20, 23, 59)),
    ("r3", "u4", "b1", 1, 9, "no", datetime(2020, 2, 1)),
    ("r4", "u3", "b2", 4, 2, "fine", datetime(2021, 3, 1)),
    ("r5", "u1", "b2", 1, 0, "a" * 4000, datetime(2021, 3, 2)),
    ("r6", "u2", "b4", 3, 1, "a" * 3999, datetime(2021, 4, 1)),
    ("r7", "u2", "b3", 5, 1, None, datetime(2021, 5, 1)),
]
CHECKIN_ROWS = [("b1", "2020-01-01 10:00:00, 2020-01-02 11:00:00"), ("b1", "2020-01-01 10:00:00, 2020-01-02 11:00:00")]


def golden_sources(spark) -> Sources:
    return Sources(
        businesses=spark.createDataFrame(BUSINESS_ROWS, BUSINESSES),
        checkins=spark.createDataFrame(CHECKIN_ROWS, CHECKINS),
        reviewers=spark.createDataFrame(USER_ROWS, REVIEWERS),
        elite_years=spark.createDataFrame(ELITE_ROWS, ELITE_YEARS),
        reviews=spark.createDataFrame(REVIEW_ROWS, REVIEWS),
    )
