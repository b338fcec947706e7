"""Hand-worked results of the analyses. All rows are made up for the tests."""

from datetime import date
from types import SimpleNamespace

from starhouse.plans import insights
from starhouse.plans.reports import checkin_activity


def test_lag_of_visits_to_the_next_review(spark):
    visits = "2020-01-09 10:00:00, 2020-01-01 23:59:59,2020-01-01 08:00:00, 2020-02-30 08:00:00, soon, 2020-03-01 00:00:00"
    checkins = spark.createDataFrame([("a", visits), ("b", "2020-01-01 08:00:00"), ("c", "")], "business_id string, date string")
    reviews = spark.createDataFrame(
        [("a", date(2020, 1, 4)), ("a", date(2020, 1, 9)), ("a", date(2020, 1, 9)), ("b", None), ("d", date(2020, 1, 1))],
        "business_id string, date date",
    )
    got = {r.business_id: tuple(r)[1:] for r in insights.review_response_lag(checkins, reviews).collect()}
    assert got == {"a": (4, 2, 3, 2.0, 3.0), "b": (1, 0, 0, None, None), "c": (0, 1, 0, None, None)}


def test_median_lag_between_two_days(spark):
    checkins = spark.createDataFrame([("a", "2020-01-01 08:00:00,2020-01-04 08:00:00")], "business_id string, date string")
    reviews = spark.createDataFrame([("a", date(2020, 1, 4))], "business_id string, date date")
    assert insights.review_response_lag(checkins, reviews).first().median_days == 1.5


def test_labels_above_through_levels_and_circles(spark, scratch):
    chain = [(f"l{i}", f"l{i + 1}") for i in range(40)] + [("l40", None), ("x", "y"), ("y", "x"), ("x", "y")]
    parents = spark.createDataFrame(chain, "category_name string, parent_name string")
    pairs = {tuple(r) for r in insights.labels_above(parents, scratch).collect()}
    expected = {(f"l{i}", f"l{j}") for i in range(41) for j in range(i, 41)}
    assert pairs == expected | {(a, b) for a in "xy" for b in "xy"}


def test_words_count_once_a_review(spark):
    reviews = spark.createDataFrame([("Great great  caf ", 5), ("great", None), ("  ", 1), ("GREAT", 2)], "text string, stars int")
    got = {tuple(r) for r in insights.review_word_ratings(reviews).collect()}
    assert got == {("great", 3, 3.5), ("caf", 1, 5.0)}


def test_unreadable_check_ins_are_counted_without_a_month(spark):
    checkins = spark.createDataFrame([("a", "2020-01-01 08:00:00, soon, 2020-02-30 08:00:00")], "business_id string, date string")
    businesses = spark.createDataFrame([("a",)], "business_id string")
    got = {tuple(r) for r in checkin_activity(checkins, businesses).collect()}
    assert got == {("a", 2020, 1, 1), ("a", None, None, 2)}


def test_rating_shift_takes_the_earliest_of_equal_splits(spark):
    months = {"a": [(1, 5), (2, 3), (3, 5)], "b": [(1, 4), (2, 4)], "c": [(7, 1), (7, 5)], "d": [(1, 1), (2, 1), (3, 5), (3, 4)]}
    reviews = [(b, s, date(2020, m, 9)) for b, listed in months.items() for m, s in listed] + [("a", None, date(2021, 1, 1)), ("zz", 1, date(2020, 1, 1))]
    wh = SimpleNamespace(
        review=spark.createDataFrame(reviews, "business_id string, stars int, date date"),
        business=spark.createDataFrame([(b,) for b in [*months, "unseen"]], "business_id string"),
    )
    got = {r.business_id: (r.reviews, r.changed_from, r.stars_before, r.stars_after) for r in insights.business_rating_shift(wh).collect()}
    assert got == {
        "a": (3, date(2020, 2, 1), 5.0, 4.0),
        "b": (2, None, None, None),
        "c": (2, None, None, None),
        "d": (4, date(2020, 3, 1), 1.0, 4.5),
    }
