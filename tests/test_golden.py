"""Hand-worked expected results on the small fixture of tests/fixture.py."""

import pytest
from pyspark.sql import functions as F

from starhouse.functions.keys import surrogate_key_value
from starhouse.operators import integrity
from starhouse.operators.dimensions import CATEGORY_NS, dim_checkin
from starhouse.operators.facts import fact_tendency
from starhouse.plans import reports as R
from starhouse.plans.warehouse import Warehouse
from tests.conftest import normalise
from tests.fixture import golden_sources


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_sources(golden_sources(spark))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_category_and_bridge(wh):
    assert sorted(r[0] for r in wh.category.select("category_name").collect()) == [" Bars", " Food", "Bars", "Food"]
    assert wh.business_category.count() == 5
    ids = {r[0] for r in wh.category.select("category_id").collect()}
    assert {r[0] for r in wh.business_category.select("category_id").collect()} <= ids


def test_service_and_restaurant(wh):
    wifi = dict(rows(wh.service, "business_id", "Wifi"))
    assert wifi == {"b1": "free", "b2": "no", "b3": "undefined", "b4": "None"}
    price = dict(rows(wh.restaurant, "business_id", "RestaurantsPriceRange2"))
    assert price == {"b1": None, "b2": True, "b3": None, "b4": False}
    flags = wh.service.select("ByAppointmentOnly", "OutdoorSeating", "BusinessAcceptsCreditCards")
    assert all(v is not None for r in flags.collect() for v in r)


def test_elite_and_review(wh):
    assert wh.elite.count() == 3
    review = {r["review_id"]: r for r in wh.review.collect()}
    assert sorted(review) == ["r1", "r2", "r4", "r6"]
    assert review["r1"]["year"] == 2019
    assert review["r1"]["text"] == "Tr s bon "
    assert str(review["r2"]["date"]) == "2020-01-20"


def test_fact(wh):
    fact = {r["business_id"]: r for r in wh.tendency.collect()}
    b1, b2, b3, b4 = (fact[k] for k in ("b1", "b2", "b3", "b4"))
    assert (b1.average_stars, b1.useful_reviews, b1.category_count, b1.elite_count) == (4.0, 4, 2, 2)
    assert b1.elite_average_stars == pytest.approx(11 / 3)
    assert (b2.average_stars, b2.useful_reviews, b2.category_count, b2.elite_average_stars, b2.elite_count) == (
        4.0, 4, 2, None, 0)
    assert (b3.average_stars, b3.useful_reviews, b3.category_count, b3.elite_average_stars, b3.elite_count) == (
        None, None, 0, None, 0)
    assert (b4.average_stars, b4.useful_reviews, b4.category_count, b4.elite_average_stars, b4.elite_count) == (
        3.0, 1, 1, 3.0, 1)


def test_fact_unweighted(wh):
    fact = fact_tendency(wh.business, wh.review, wh.elite, wh.business_category, weighted=False)
    b1 = fact.where("business_id = 'b1'").first()
    assert (b1.average_stars, b1.useful_reviews, b1.elite_average_stars) == (3.5, 1, 3.5)


def test_checkin_ids_unique(wh, spark):
    ids = dim_checkin(spark.createDataFrame([("b1", "x"), ("b1", "x")], "business_id string, date string"))
    assert ids.select("checkin_id").distinct().count() == 2


def test_reports(wh):
    assert rows(R.card_acceptance_by_rating(wh), "rating", "accepts", "refuses") == [(3, 0, 1), (4, 1, 1), (None, 0, 1)]
    assert sorted(rows(R.rating_by_category(wh), "category_name", "rating")) == [
        (" Bars", 4), (" Food", 4), ("Bars", 4), ("Food", 4)]
    food = surrogate_key_value("Food", CATEGORY_NS)
    assert rows(R.category_rating_points(wh, food), "rating", "review_count") == [(3, 2), (4, 10)]
    assert rows(R.rating_by_state(wh), "state", "rating") == [("NV", None), ("AZ", 4.0), (None, 3.0)]
    assert rows(R.state_business_count(wh, "AZ"), "businesses") == [(2,)]
    assert rows(R.state_avg_review_count(wh, "AZ"), "avg_reviews") == [(7.0,)]
    assert rows(R.state_elite_members(wh, "AZ"), "businesses", "avg_elite_members") == [(2, 1.0)]
    assert rows(R.state_business_count(wh, "XX"), "businesses") == [(0,)]
    assert rows(R.monthly_rating(wh, "Alpha"), "business_id", "business_name", "year", "month", "rating") == [
        ("b1", "Alpha", 2020, 1, 3.5), ("b4", "Alpha", 2021, 4, 3.0)]
    assert rows(R.rating_by_wheelchair_access(wh), "accessible", "not_accessible") == [(5, 3)]
    assert rows(R.rating_by_service_count(wh), "services", "rating") == [(2, 4.0), (0, 3.5)]
    assert sorted(rows(R.rating_by_wifi(wh), "wifi", "rating")) == [("free", 4.0), ("no", 4.0)]
    assert sorted(rows(R.reviews_by_wifi(wh), "wifi", "avg_reviews")) == [("free", 10), ("no", 4)]
    assert sorted(rows(R.rating_by_business_type(wh), "business_type", "rating")) == [
        ("Non-Restaurant", 3.0), ("Restaurant", 4.0)]
    assert sorted(rows(R.reviews_by_business_type(wh), "business_type", "avg_reviews")) == [
        ("Non-Restaurant", 2.0), ("Restaurant", 7.0)]
    assert sorted(rows(R.rating_by_weekend_opening(wh), "weekend", "rating"), key=str) == sorted(
        [("Ouvert", 4.0), ("Fermé", None), ("Samedi Seulement", 4.0)], key=str)
    assert rows(R.yearly_reviews(wh, "AZ"), "reviews", "year", "state") == [(2, 2020, "AZ"), (1, 2021, "AZ")]
    assert sorted(rows(R.elite_rating_by_state(wh), "state", "business_rating", "useful_rating", "not_useful_rating"),
                  key=str) == [("AZ", 4.0, 5.0, 2.0), ("NV", None, None, None)]
    assert sorted(rows(R.elite_reviews_by_state(wh), "state", "joined_rows", "useful_reviews", "not_useful_reviews"),
                  key=str) == sorted([("AZ", 4, 2, 1), (None, 1, 1, 0)], key=str)
    summary = R.business_review_summary(wh)
    assert sorted(rows(summary, "state", "joined_rows", "useful_reviews", "not_useful_reviews", "total_reviews"),
                  key=str) == sorted([("AZ", 4, 2, 1, 4), ("NV", 1, 0, 0, 0), (None, 1, 1, 0, 1)], key=str)
    assert summary.sparkSession.catalog.tableExists("BusinessReviewSummary")


def test_cube(wh):
    cube = rows(R.state_category_cube(wh), "state", "category", "average_stars")
    assert len(cube) == 12
    totals = sorted(v for s, c, v in cube if (s, c) == ("Total", "All Categories"))
    assert totals == [4.0, 5.0]


def test_audits(wh):
    pk = rows(integrity.audit_primary_keys(wh.tables()), "table_name", "null_rows", "duplicate_keys")
    assert len(pk) == 9 and all(n == 0 and d == 0 for _, n, d in pk)
    fk = rows(integrity.audit_foreign_keys(wh.tables()), "child", "key_column", "orphan_rows")
    assert [r for r in fk if r[2]] == [("review", "user_id", 1)]


def test_audits_find_planted_violations(wh, spark):
    tables = wh.tables()
    tables["review"] = tables["review"].unionByName(tables["review"].where("review_id = 'r1'"))
    tables["business_category"] = tables["business_category"].unionByName(
        spark.createDataFrame([("zz", 1)], "business_id string, category_id bigint"))
    pk = dict((r[0], (r[1], r[2])) for r in rows(integrity.audit_primary_keys(tables), "table_name", "null_rows", "duplicate_keys"))
    assert pk["review"] == (0, 1)
    fk = {(r[0], r[1]): r[2] for r in rows(integrity.audit_foreign_keys(tables), "child", "key_column", "orphan_rows")}
    assert fk[("business_category", "business_id")] == 1
    assert fk[("business_category", "category_id")] == 1
    violations = {(r[0], r[1], r[2]): r[3] for r in rows(integrity.key_violations(tables), "table_name", "kind", "key_columns", "violations")}
    assert violations[("review", "primary", "review_id")] == 1
    assert len(violations) == 17


def test_trimmed_labels(spark):
    wh = Warehouse.from_sources(golden_sources(spark), trim_labels=True)
    assert sorted(r[0] for r in wh.category.select("category_name").collect()) == ["Bars", "Food"]
    assert wh.business_category.count() == 5
    assert wh.category.where(F.col("category_id").isNull()).count() == 0


def test_checkin_activity(spark, wh):
    # made-up check-in lists: a repeated record, an unparseable piece, an unknown business
    checkins = spark.createDataFrame(
        [
            ("b1", "2020-01-01 10:00:00, 2020-01-31 23:59:59, 2020-02-01 00:00:00"),
            ("b1", "2020-01-01 10:00:00, 2020-01-31 23:59:59, 2020-02-01 00:00:00"),
            ("b2", "not a time, 2019-12-31 08:00:00"),
            ("zz", "2020-01-01 10:00:00"),
            ("b3", None),
        ],
        "business_id string, date string",
    )
    got = normalise(rows(R.checkin_activity(checkins, wh.business), "business_id", "year", "month", "checkins"))
    assert got == [("b1", 2020, 1, 4), ("b1", 2020, 2, 2), ("b2", 2019, 12, 1), ("b2", None, None, 1)]


def test_elite_year_activity(wh):
    got = sorted(rows(R.elite_year_activity(wh), "year", "elite_members", "reviews", "rating"))
    assert got == [(2019, 1, 0, None), (2020, 2, 2, 3.5)]


def test_all_tables_conform_to_storage_types(wh):
    from starhouse.operators.sinks import conform_types

    for name, table in wh.tables().items():
        conformed = conform_types(table)
        kinds = {f.dataType.typeName() for f in conformed.schema.fields}
        assert not kinds & {"boolean", "double", "float"}, name
        assert conformed.count() == table.count(), name


def test_category_share_by_state(spark):
    trimmed = Warehouse.from_sources(golden_sources(spark), trim_labels=True)
    got = sorted(rows(R.category_share_by_state(trimmed), "state", "category", "businesses", "share"))
    assert got == [("AZ", "Bars", 2, 1.0), ("AZ", "Food", 2, 1.0)]


def test_checkin_review_ratio(spark, wh):
    # made-up check-in lists, as in test_checkin_activity
    checkins = spark.createDataFrame(
        [
            ("b1", "2020-01-01 10:00:00, 2020-01-31 23:59:59, 2020-02-01 00:00:00"),
            ("b1", "2020-01-01 10:00:00, 2020-01-31 23:59:59, 2020-02-01 00:00:00"),
            ("b2", "not a time, 2019-12-31 08:00:00"),
            ("zz", "2020-01-01 10:00:00"),
        ],
        "business_id string, date string",
    )
    got = normalise(rows(R.checkin_review_ratio(checkins, wh), "business_id", "year", "month", "checkins", "reviews"))
    assert got == [
        ("b1", 2020, 1, 4, 2),
        ("b1", 2020, 2, 2, 0),
        ("b2", 2019, 12, 1, 0),
        ("b2", 2021, 3, 0, 1),
        ("b2", None, None, 1, 0),
        ("b4", 2021, 4, 0, 1),
    ]
