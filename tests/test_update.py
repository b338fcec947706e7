"""Batches brought into a stored warehouse give what a full load of all rows gives."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starhouse.operators.sinks import load_record, new_version, write_versioned
from starhouse.plans import jobs
from starhouse.plans.load import load_warehouse, read_warehouse
from starhouse.plans.update import fact_changes, update_warehouse
from starhouse.sources.files import Sources, load_sources
from starhouse.sources.schemas import ELITE_YEARS, REVIEWS, WAREHOUSE_TABLES
from tests.conftest import data_dir, normalise
from tests.fixture import golden_sources


def assert_same_tables(got, expected):
    for name in WAREHOUSE_TABLES:
        assert normalise(got[name].collect()) == normalise(expected[name].collect()), name


@pytest.mark.parametrize("folder, cuts", [("odd", ("2016-01-01", "2020-01-01")), ("sf0.001", ("2021-01-01",))])
def test_batches_equal_a_full_load(spark, scratch, folder, cuts):
    """Batches are cut by date and by a hash of the elite rows, so that an author's earliest elite year may come last."""
    given = load_sources(spark, data_dir(folder))
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + F.when(F.col("date") >= F.lit(cut).cast("timestamp_ntz"), 1).otherwise(0)
    reviews = given.reviews.withColumn("batch", batch)
    elite = given.elite_years.withColumn("batch", F.pmod(F.hash("user_id", "year"), F.lit(len(cuts) + 1)))
    part = lambda rows, i: rows.where(F.col("batch") == i).drop("batch")
    load_warehouse(Sources(given.businesses, given.checkins, given.reviewers, part(elite, 0), part(reviews, 0)), scratch, updatable=True)
    for i in range(1, len(cuts) + 1):
        assert update_warehouse(spark, scratch, part(reviews, i), part(elite, i), given.reviewers).changed
    full = load_warehouse(given, f"{scratch}/full").warehouse
    assert_same_tables(read_warehouse(spark, scratch), full)
    again = update_warehouse(spark, scratch, part(reviews, 1).repartition(3), part(elite, 1), given.reviewers)
    assert not again.changed
    assert_same_tables(again.after, full)


def test_an_author_who_becomes_elite_brings_earlier_reviews(spark, scratch):
    given = golden_sources(spark)
    elite = spark.createDataFrame([("u4", 2021), ("u1", 2015)], ELITE_YEARS)
    row = ("r1", "u0", "b3", 1, 1, "made up for this test", datetime(2021, 5, 5))  # takes over a known id
    reviews = spark.createDataFrame([row, row], REVIEWS)
    elite = elite.union(spark.createDataFrame([("u0", 2021)], ELITE_YEARS))
    load_warehouse(given, scratch, updatable=True)
    result = update_warehouse(spark, scratch, reviews, elite, given.reviewers)
    every = Sources(given.businesses, given.checkins, given.reviewers, given.elite_years.union(elite), given.reviews.union(reviews))
    full = load_warehouse(every, f"{scratch}/full").warehouse
    assert_same_tables(result.after, full)
    changes = {r.business_id: r for r in fact_changes(result.before, result.after).collect()}
    assert len(changes) == 4 and changes["b3"].average_stars_before != changes["b3"].average_stars


def test_a_stop_midway_changes_nothing_and_a_plain_load_takes_no_update(spark, scratch):
    given = golden_sources(spark)
    load_warehouse(given, scratch)
    version = load_record(spark, scratch).version
    write_versioned(given.reviews, scratch, "review", new_version())  # written but never committed
    assert load_record(spark, scratch).version == version
    with pytest.raises(ValueError, match="updatable"):
        update_warehouse(spark, scratch, given.reviews, given.elite_years, given.reviewers)


def test_a_stored_warehouse_is_loaded_again_after_its_files_changed(spark, scratch):
    given = golden_sources(spark)
    for name in ("businesses", "checkins", "reviewers", "elite_years", "reviews"):
        getattr(given, name).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda: {r.result_rows for r in jobs.dashboard_refresh(spark, scratch).where("report = 'state_category_cube'").collect()}
    before = rows()
    assert rows() == before
    given.businesses.where("business_id = 'b1'").write.mode("overwrite").parquet(f"{scratch}/businesses.parquet")
    assert rows() != before
