"""Skewed input: one business holds a third of all reviews, one elite author writes a
third of them, and one review id repeats hundreds of times. The pre-aggregated jobs
must still agree with the plain join form of the reference SQL.

All rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from starhouse.operators import warehouse_sql as W
from starhouse.plans import insight_sql as I
from starhouse.plans import jobs
from starhouse.plans import report_sql as R
from starhouse.sources.schemas import BUSINESSES, CHECKINS, ELITE_YEARS, REVIEWERS, REVIEWS
from tests.conftest import duck, normalise

N_REVIEWS = 6000


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    ids = spark.range(N_REVIEWS)
    reviews = ids.select(
        F.when(F.col("id") % 10 == 0, F.lit("hot-review")).otherwise(F.concat(F.lit("r"), F.col("id"))).alias("review_id"),
        F.when(F.col("id") % 3 == 0, F.lit("u0")).otherwise(F.concat(F.lit("u"), (F.col("id") % 97).cast("string"))).alias("user_id"),
        F.when(F.col("id") % 3 == 1, F.lit("b0")).otherwise(F.concat(F.lit("b"), (F.col("id") % 41).cast("string"))).alias("business_id"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise((F.col("id") % 5 + 1).cast("int")).alias("stars"),
        (F.col("id") % 4).cast("int").alias("useful"),
        F.when(F.col("id") % 53 == 0, F.lit(None))
        .when(F.col("id") % 89 == 0, F.repeat(F.lit("é"), 4000))
        .otherwise(F.concat(F.lit("Nice! "), F.col("id").cast("string"))).alias("text"),
        F.expr("timestamp_ntz'2015-01-01 00:00:00' + make_dt_interval(id % 2000, 0, 0, 0)").alias("date"),
    )
    spark.createDataFrame(reviews.rdd, REVIEWS).write.parquet(os.path.join(folder, "reviews.parquet"))
    users = spark.range(97).select(
        F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"),
        ((F.col("id") % 40) / 10 + 1).alias("average_stars"),
        (F.col("id") % 7).cast("int").alias("useful"),
    )
    spark.createDataFrame(users.rdd, REVIEWERS).write.parquet(os.path.join(folder, "reviewers.parquet"))
    elite = spark.range(60).select(
        F.concat(F.lit("u"), (F.col("id") % 30).cast("string")).alias("user_id"),
        (2010 + F.col("id") % 3).cast("int").alias("year"),
    )
    spark.createDataFrame(elite.rdd, ELITE_YEARS).write.parquet(os.path.join(folder, "elite_years.parquet"))
    businesses = [
        (f"b{i}", f"Shop {i % 5}", None, None, ["AZ", "NV", None][i % 3], None, None, None, 1.0 + (i % 9) / 2,
         i * 3, 1, None, ["Food, Bars", "Bars", None, "Food"][i % 4], None)
        for i in range(41)
    ]
    spark.createDataFrame(businesses, BUSINESSES).write.parquet(os.path.join(folder, "businesses.parquet"))
    spark.createDataFrame([("b0", "2020-01-01 00:00:00")], CHECKINS).write.parquet(os.path.join(folder, "checkins.parquet"))
    return folder


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.dim_review, W.DIM_REVIEW),
        (jobs.fact_tendency, W.FACT_TENDENCY),
        (jobs.fact_tendency_unweighted, W.FACT_TENDENCY_UNWEIGHTED),
        (jobs.review_rejections, W.REVIEW_REJECTIONS),
        (jobs.audit_foreign_keys, W.AUDIT_FOREIGN_KEYS),
        (jobs.business_ranking, I.BUSINESS_RANKING),
        (jobs.elite_rating_by_state, R.ELITE_RATING_BY_STATE),
        (jobs.business_review_summary, R.BUSINESS_REVIEW_SUMMARY),
        (jobs.monthly_rating_all, R.MONTHLY_RATING_ALL),
        (jobs.audit_primary_keys, W.AUDIT_PRIMARY_KEYS),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_skewed_input_matches_reference_sql(spark, skewed_dir, job, sql):
    expected = duck(skewed_dir).execute(sql).fetchall()
    assert normalise(job(spark, skewed_dir).collect()) == normalise(expected)


def test_hot_business_counts(spark, skewed_dir):
    fact = jobs.fact_tendency(spark, skewed_dir).where("business_id = 'b0'").first()
    assert fact.elite_count > 0 and fact.average_stars is not None
