"""The review stream ends in the same tables as the batch load, whatever the arrival
order, and a restart resumes without loss or doubles."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from starhouse.operators.dimensions import dim_review
from starhouse.plans.reports import monthly_rating_all
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.files import Sources
from starhouse.sources.schemas import BUSINESSES, CHECKINS, ELITE_YEARS, REVIEWERS, REVIEWS
from starhouse.streaming import (
    MonthlyRatingSink,
    compact_monthly_deltas,
    compact_review_log,
    ReviewTableSink,
    read_monthly_rating,
    read_review_table,
    run_review_stream,
)
from tests.conftest import data_dir, normalise

# Made-up reviews arriving in four files: late rows, a repeated review_id whose later row
# wins, an exact repeat, a later row that loses, and rows that never qualify.
FILES = [
    [
        ("r1", "u1", "b1", 3, 0, "good", datetime(2020, 1, 5)),
        ("r2", "u1", "b1", 5, 1, "great", datetime(2020, 1, 9)),
        ("r3", "u2", "b2", 4, 0, "fine", datetime(2020, 2, 1)),
    ],
    [
        ("r4", "u2", "b2", 2, 2, "late row", datetime(2012, 6, 1)),
        ("r1", "u1", "b1", 3, 0, "good", datetime(2020, 1, 5)),
        ("r9", "u9", "b1", 1, 0, "not elite", datetime(2020, 1, 5)),
    ],
    [
        ("r2", "u0", "b2", 1, 0, "replaces the earlier r2 row", datetime(2021, 3, 1)),
        ("r3", "u2", "b2", 5, 0, "loses to the earlier r3 row", datetime(2022, 1, 1)),
        ("r5", "u2", "b1", None, None, "no stars", None),
    ],
    [
        ("r6", "u1", "b3", 4, 1, "x" * 4000, datetime(2019, 1, 1)),
        ("r7", "u1", "b2", 4, 1, "on time", datetime(2020, 2, 2)),
    ],
]
ELITE = [("u0", 2015), ("u1", 2019), ("u2", 2020), ("u2", 2018)]


def _businesses(spark):
    rows = [(b, f"Name {b}", None, None, "ST", None, None, None, 3.0, 1, 1, None, None, None) for b in ("b1", "b2", "b3")]
    return spark.createDataFrame(rows, BUSINESSES)


def _write_files(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _batch_sources(spark):
    all_rows = [r for f in FILES for r in f]
    return Sources(
        businesses=_businesses(spark),
        checkins=spark.createDataFrame([], CHECKINS),
        reviewers=spark.createDataFrame([("u0", 3.0, 1), ("u1", 4.0, 2), ("u2", 2.5, 3)], REVIEWERS),
        elite_years=spark.createDataFrame(ELITE, ELITE_YEARS),
        reviews=spark.createDataFrame(all_rows, REVIEWS),
    )


def test_stream_matches_batch_after_restart(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    elite = spark.createDataFrame(ELITE, ELITE_YEARS)
    table, monthly = os.path.join(scratch, "table"), os.path.join(scratch, "monthly")
    ck_table, ck_monthly = os.path.join(scratch, "ck_table"), os.path.join(scratch, "ck_monthly")

    def run():
        run_review_stream(spark, incoming + "/*", elite, ReviewTableSink(table), ck_table, files_per_batch=1)
        run_review_stream(spark, incoming + "/*", elite, MonthlyRatingSink(monthly), ck_monthly, files_per_batch=1)

    # First run sees two files, then the job stops; the restart sees all four.
    _write_files(spark, incoming, FILES[:2])
    run()
    for i, rows in enumerate(FILES[2:], start=2):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(os.path.join(incoming, f"part{i}"))
    run()
    run()  # a restart with nothing new changes nothing

    src = _batch_sources(spark)
    expected_review = dim_review(src.reviews, src.elite_years)
    assert normalise(read_review_table(spark, table).collect()) == normalise(expected_review.collect())

    wh = Warehouse.from_sources(src)
    got = read_monthly_rating(spark, monthly, src.businesses)
    assert normalise(got.collect()) == normalise(monthly_rating_all(wh).collect())
    r2 = read_review_table(spark, table).where(F.col("review_id") == "r2").first()
    assert r2.user_id == "u0"


class _FailOnce:
    """Wraps a sink and fails the first time it has handled ``batch`` (after its writes),
    as an executor or driver loss at the worst moment would."""

    def __init__(self, sink, batch):
        self.sink, self.batch, self.failed = sink, batch, False

    def __call__(self, df, batch_id):
        self.sink(df, batch_id)
        if batch_id == self.batch and not self.failed:
            self.failed = True
            raise RuntimeError("injected failure after the batch was written")


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    _write_files(spark, incoming, FILES)
    elite = spark.createDataFrame(ELITE, ELITE_YEARS)
    monthly, table = os.path.join(scratch, "monthly"), os.path.join(scratch, "table")
    flaky_monthly = _FailOnce(MonthlyRatingSink(monthly), batch=1)
    flaky_table = _FailOnce(ReviewTableSink(table), batch=2)
    for sink, target, ck in ((flaky_monthly, monthly, "ck_m"), (flaky_table, table, "ck_t")):
        try:
            run_review_stream(spark, incoming + "/*", elite, sink, os.path.join(scratch, ck), files_per_batch=1)
        except Exception:
            pass
        assert sink.failed
        run_review_stream(spark, incoming + "/*", elite, sink, os.path.join(scratch, ck), files_per_batch=1)

    src = _batch_sources(spark)
    wh = Warehouse.from_sources(src)
    got = read_monthly_rating(spark, monthly, src.businesses)
    assert normalise(got.collect()) == normalise(monthly_rating_all(wh).collect())
    expected_review = dim_review(src.reviews, src.elite_years)
    assert normalise(read_review_table(spark, table).collect()) == normalise(expected_review.collect())


def test_compaction_keeps_results(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    elite = spark.createDataFrame(ELITE, ELITE_YEARS)
    monthly, table = os.path.join(scratch, "monthly"), os.path.join(scratch, "table")

    def run():
        run_review_stream(spark, incoming + "/*", elite, ReviewTableSink(table), os.path.join(scratch, "ck_t"), 1)
        run_review_stream(spark, incoming + "/*", elite, MonthlyRatingSink(monthly), os.path.join(scratch, "ck_m"), 1)

    _write_files(spark, incoming, FILES[:2])
    run()
    assert compact_review_log(spark, table) == 0
    assert compact_review_log(spark, monthly) == 0
    assert compact_review_log(spark, monthly) is None  # nothing new to fold
    assert compact_monthly_deltas(spark, monthly) == 0
    for i, rows in enumerate(FILES[2:], start=2):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(os.path.join(incoming, f"part{i}"))
    run()
    assert compact_review_log(spark, table) == 2
    assert compact_monthly_deltas(spark, monthly) == 2

    src = _batch_sources(spark)
    wh = Warehouse.from_sources(src)
    assert normalise(read_review_table(spark, table).collect()) == normalise(
        dim_review(src.reviews, src.elite_years).collect()
    )
    got = read_monthly_rating(spark, monthly, src.businesses)
    assert normalise(got.collect()) == normalise(monthly_rating_all(wh).collect())


def test_stream_jobs_read_a_folder_of_part_files(spark, scratch):
    from starhouse.plans import jobs

    for name in ("businesses", "checkins", "reviewers", "elite_years", "reviews"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = normalise(jobs.dim_review(spark, scratch).collect())
    assert normalise(jobs.stream_review_load(spark, scratch, f"{scratch}/work").collect()) == expected
    ratings = normalise(jobs.stream_monthly_rating(spark, scratch, f"{scratch}/monthly").collect())
    assert ratings == normalise(jobs.monthly_rating_all(spark, scratch).collect())
