"""Randomised raw tables (seeded, made up for the test) run through the jobs and the
reference SQL; both must agree exactly."""

import os
import random
from datetime import datetime, timedelta

import pytest

from starhouse.operators import warehouse_sql as W
from starhouse.plans import jobs
from starhouse.plans import report_sql as R
from starhouse.sources.schemas import BUSINESSES, CHECKINS, ELITE_YEARS, PARSED_ATTRIBUTES, REVIEWERS, REVIEWS
from tests.conftest import duck, normalise

FLAG_WORDS = ["True", "False", "None", " True", "true", "FALSE", "yes", "0", "1", "n/a", "", "t", "N", None]
WIFI_WORDS = ["u'free'", "'free'", "u'no'", "'no'", "u'paid'", "'paid'", "None", "free", "can't", "u'", "'", None]
PRICE_WORDS = ["1", "2", "3", "4", "0", "None", None]
LABELS = ["Food", " Food", "Bars", "food", "", " ", "Coffee & Tea", "Pizza", " Pizza ", "\tPizza"]
TEXT_PIECES = ["good", "Très bon", "😀", "日本", "مرحبا", "\n", "\t", " ", "x" * 50, "!"]


def _text(rng):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return rng.choice(["a" * 3999, "é" * 4000, "b" * 4001])
    return "".join(rng.choice(TEXT_PIECES) for _ in range(rng.randint(0, 12)))


def _tables(seed):
    rng = random.Random(seed)
    businesses = []
    for i in range(40):
        attrs = None
        if rng.random() > 0.1:
            attrs = tuple(
                rng.choice(WIFI_WORDS) if n == "WiFi"
                else rng.choice(PRICE_WORDS) if n == "RestaurantsPriceRange2"
                else rng.choice(FLAG_WORDS)
                for n in PARSED_ATTRIBUTES
            )
        cats = None if rng.random() < 0.1 else ",".join(rng.choice(LABELS) for _ in range(rng.randint(1, 4)))
        hours = None if rng.random() < 0.2 else tuple(rng.choice(["9:0-17:0", None]) for _ in range(7))
        businesses.append((
            f"b{i}", rng.choice(["Alpha", "Beta", "Gamma"]), None, None, rng.choice(["AZ", "NV", "az", None]),
            None, None, None, rng.choice([1.0, 2.5, 3.5, 4.0, 5.0, None]), rng.randint(0, 300), 1, attrs, cats, hours,
        ))
    reviewers = [(f"u{i}", rng.choice([None, 1.0, 3.33, 4.25, 4.75]), rng.randint(0, 50)) for i in range(30)]
    elite = [(f"u{rng.randint(0, 40)}", rng.choice([2015, 2016, 2017, 20])) for _ in range(40)]
    reviews = []
    for i in range(400):
        rid = f"r{rng.randint(0, 250)}"
        date = None if rng.random() < 0.03 else datetime(2014, 1, 1) + timedelta(hours=rng.randint(0, 40000))
        reviews.append((
            rid, None if rng.random() < 0.03 else f"u{rng.randint(0, 40)}",
            None if rng.random() < 0.03 else f"b{rng.randint(0, 45)}",
            rng.choice([1, 2, 3, 4, 5, None]), rng.choice([0, 1, 2, None]), _text(rng), date,
        ))
    checkins = [(f"b{i}", "2020-01-01 10:00:00, 2020-02-03 11:00:00") for i in range(5)]
    return {"businesses": (businesses, BUSINESSES), "reviewers": (reviewers, REVIEWERS),
            "elite_years": (elite, ELITE_YEARS), "reviews": (reviews, REVIEWS), "checkins": (checkins, CHECKINS)}


@pytest.fixture(scope="module", params=[1, 2, 3])
def fuzz_dir(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"fuzz{request.param}"))
    for name, (rows, schema) in _tables(request.param).items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CHECKS = [
    (jobs.dim_category, W.DIM_CATEGORY),
    (jobs.bridge_business_category_trimmed, W.BRIDGE_BUSINESS_CATEGORY_TRIMMED),
    (jobs.dim_service, W.DIM_SERVICE),
    (jobs.dim_restaurant, W.DIM_RESTAURANT),
    (jobs.dim_review, W.DIM_REVIEW),
    (jobs.fact_tendency, W.FACT_TENDENCY),
    (jobs.review_rejections, W.REVIEW_REJECTIONS),
    (jobs.business_attribute_profile, W.BUSINESS_ATTRIBUTE_PROFILE),
    (jobs.rating_by_state, R.RATING_BY_STATE),
    (jobs.elite_rating_by_state, R.ELITE_RATING_BY_STATE),
    (jobs.state_category_cube, R.STATE_CATEGORY_CUBE),
    (jobs.monthly_rating_all, R.MONTHLY_RATING_ALL),
    (jobs.elite_year_activity, R.ELITE_YEAR_ACTIVITY),
]


def test_random_tables_match_reference_sql(spark, fuzz_dir):
    con = duck(fuzz_dir)
    failures = []
    for job, sql in CHECKS:
        if normalise(job(spark, fuzz_dir).collect()) != normalise(con.execute(sql).fetchall()):
            failures.append(job.__name__)
    assert failures == []
