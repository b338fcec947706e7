"""Plan shape and invariants: built-in expressions only, no pairwise products, and
results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from starhouse.operators.quality import approx_elite_count
from starhouse.operators.skew import repeat_rows
from starhouse.plans import jobs
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.files import Sources, load_sources
from tests.conftest import data_dir, normalise

PLANNED = [
    jobs.dim_category,
    jobs.bridge_business_category,
    jobs.dim_review,
    jobs.fact_tendency,
    jobs.audit_primary_keys,
    jobs.audit_foreign_keys,
    jobs.business_attribute_profile,
    jobs.rating_by_category,
    jobs.rating_by_state,
    jobs.elite_rating_by_state,
    jobs.business_review_summary,
    jobs.state_category_cube,
    jobs.monthly_rating_all,
    jobs.approx_elite_count,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window")


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_plan_uses_only_builtin_operators(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan, name


def test_review_scan_prunes_columns_and_pushes_filter(spark):
    plan = jobs.dim_review(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(text)" in plan
    assert "funny" not in plan and "cool" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    src = load_sources(spark, data_dir("odd"))
    shuffled = Sources(*(getattr(src, f).repartition(7) for f in ("businesses", "checkins", "reviewers", "elite_years", "reviews")))
    a = Warehouse.from_sources(src).tendency
    b = Warehouse.from_sources(shuffled).tendency
    assert normalise(a.collect()) == normalise(b.collect())
    assert a.count() == a.select("business_id").distinct().count() == src.businesses.count()


def test_approx_elite_count_within_bound(spark):
    wh = Warehouse.from_sources(load_sources(spark, data_dir("sf0.01")))
    est = approx_elite_count(wh.business, wh.review, wh.elite)
    exact = wh.tendency.select("business_id", "elite_count")
    for r in est.join(exact, "business_id").collect():
        if r.elite_count == 0:
            assert r.elite_count_estimate == 0
        else:
            assert abs(r.elite_count_estimate - r.elite_count) <= 0.05 * r.elite_count
    assert est.count() == wh.business.count()


def test_approx_elite_count_ignores_repeats(spark):
    # made-up reviews: one elite author reviewing one business many times
    review = spark.createDataFrame([(f"r{i}", "u1", "b1") for i in range(500)], "review_id string, user_id string, business_id string")
    elite = spark.createDataFrame([("u1", 2020)], "user_id string, year int")
    business = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    got = {r.business_id: r.elite_count_estimate for r in approx_elite_count(business, review, elite).collect()}
    assert got == {"b1": 1.0, "b2": 0.0}


@pytest.mark.parametrize("counts", [[0, 1, 2, 3], [1] * 50, [25_003, 1, 0]])
def test_repeat_rows_matches_brute_force(spark, counts):
    df = spark.createDataFrame([(f"k{i}", c) for i, c in enumerate(counts)], "k string, n long")
    got = repeat_rows(df, "n", chunk=1000).groupBy("k").count()
    assert {r.k: r["count"] for r in got.collect()} == {f"k{i}": c for i, c in enumerate(counts) if c > 0}
    assert repeat_rows(df, "n", chunk=1000).columns == ["k"]


def test_review_rejections_account_for_every_row(spark):
    src = load_sources(spark, data_dir("odd"))
    wh = Warehouse.from_sources(src)
    from starhouse.operators.quality import review_rejections

    rejected = review_rejections(src.reviews, src.elite_years).groupBy("review_id").count()
    kept = wh.review.groupBy("review_id").count()
    source = src.reviews.groupBy("review_id").count()
    total = (
        source.join(kept.withColumnRenamed("count", "kept"), "review_id", "left")
        .join(rejected.withColumnRenamed("count", "rejected"), "review_id", "left")
        .where(F.col("count") != F.coalesce(F.col("kept"), F.lit(0)) + F.coalesce(F.col("rejected"), F.lit(0)))
    )
    assert total.count() == 0


def test_approx_elite_count_large_groups(spark):
    # made-up reviews: 60,000 distinct elite authors on one business, 3 on another
    review = spark.range(60_000).select(
        F.concat(F.lit("r"), F.col("id")).alias("review_id"),
        F.concat(F.lit("u"), F.col("id")).alias("user_id"),
        F.when(F.col("id") < 3, F.lit("b2")).otherwise(F.lit("b1")).alias("business_id"),
    )
    elite = review.select("user_id", F.lit(2020).alias("year"))
    business = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    got = {r.business_id: r.elite_count_estimate for r in approx_elite_count(business, review, elite).collect()}
    assert abs(got["b1"] - 59_997) <= 0.05 * 59_997
    assert round(got["b2"]) == 3


def test_reports_without_dates_never_carry_review_text(spark):
    text_cleaned = "regexp_replace(text"
    assert text_cleaned in jobs.dim_review(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    for job in (jobs.fact_tendency, jobs.rating_by_state, jobs.elite_rating_by_state, jobs.approx_elite_count):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert text_cleaned not in plan, job.__name__
