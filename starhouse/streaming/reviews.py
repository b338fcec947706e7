"""Incremental maintenance of the review table and of monthly ratings from a review stream.

Reviews arrive as a stream in any order: late by years, and with repeated review ids
whose later row may replace the earlier one. The review table keeps, per review_id, the
smallest row by the survivor order of the batch table, so the final state does not
depend on arrival order.

* A streaming aggregation (``min`` of the ordering struct per review_id, JVM-side, kept
  in the state store) emits in update mode the current survivor of every id touched by
  a micro-batch, with the number of candidate rows seen so far for that id.
* ``foreachBatch`` appends these survivors to a change log, partitioned by batch id. The
  review table is the smallest logged row per review_id, so a batch replayed after a
  failure (logged twice) changes nothing. :func:`compact_review_log` folds the log into
  a base snapshot (one row per review_id) so reads and lookups stay bounded.
* Monthly ratings are kept as a log of signed deltas per (business, year, month): +1 for
  a new survivor, -1 for the survivor it replaced. Only ids seen more than once can
  have a previous survivor, so only those are looked up in the change log, which is
  sorted by review_id per batch and carries a bloom filter on it. Each batch
  attempt writes its own folder and then a completion marker; readers use one completed
  attempt per batch, so replays never double count and a half-written attempt is never
  read.

Progress (offsets and state) lives in the checkpoint folder; restarting resumes where
the last committed batch ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import half_up_quotient
from starhouse.operators.dimensions import REVIEW_COLUMNS, SURVIVOR_ORDER, elite_review_candidates, nulls_last_key
from starhouse.operators.sinks import with_bloom_filters
from starhouse.sources.schemas import REVIEWS

# Version of the state and log layout written by these jobs. A change to the streaming
# aggregation or the logs needs a new version, so old checkpoints are never resumed
# with an incompatible plan.
STATE_LAYOUT = 6


def survivor_updates(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Per review_id: the current survivor (``best``) and the candidate rows seen (``seen``).
    Works on a streaming or a static review frame."""
    candidates = elite_review_candidates(reviews, elite_years)
    return candidates.groupBy("review_id").agg(
        F.min(nulls_last_key(*SURVIVOR_ORDER)).alias("best"), F.count(F.lit(1)).alias("seen")
    )


def _changes_path(target: str) -> str:
    return f"{target.rstrip('/')}/changes"


def _deltas_path(target: str) -> str:
    return f"{target.rstrip('/')}/monthly_deltas"


def _done_path(target: str) -> str:
    return f"{target.rstrip('/')}/monthly_done"


def _write_attempt(deltas: DataFrame, target: str, batch_id: int) -> None:
    """Write one batch attempt's deltas to a folder of its own, then a marker saying the
    attempt is complete. An attempt that died before its marker is never read."""
    spark = deltas.sparkSession
    attempt = "a" + uuid.uuid4().hex
    deltas.write.mode("errorifexists").parquet(f"{_deltas_path(target)}/batch_id={batch_id}/attempt={attempt}")
    marker = spark.createDataFrame([(batch_id, attempt)], "done_batch long, done_attempt string")
    marker.write.mode("errorifexists").parquet(f"{_done_path(target)}/batch_id={batch_id}/attempt={attempt}")


def _append_changes(batch: DataFrame, target: str, batch_id: int) -> None:
    """Append a batch's survivors to the change log, sorted by review_id with a bloom
    filter on it, so a lookup of a few ids reads few row groups."""
    rows = batch.select("review_id", "best", "seen", F.lit(batch_id).alias("batch_id"))
    rows = rows.sortWithinPartitions("review_id")
    with_bloom_filters(rows.write.mode("append"), ["review_id"]).partitionBy("batch_id").parquet(_changes_path(target))


def _flatten(best: DataFrame) -> DataFrame:
    return best.select("review_id", *[F.col(f"best.{c}").alias(c) for c in SURVIVOR_ORDER]).select(*REVIEW_COLUMNS)


def _logged_changes(spark: SparkSession, target: str) -> DataFrame | None:
    return _read_or_none(spark, _changes_path(target))


def _base_path(target: str) -> str:
    return f"{target.rstrip('/')}/base"


def _base_done_path(target: str) -> str:
    return f"{target.rstrip('/')}/base_done"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _latest_base(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """(last batch folded in, attempt) of the newest completed compaction, if any."""
    return _newest_done(spark, _base_done_path(target))


def survivor_log(spark: SparkSession, target: str) -> DataFrame | None:
    """Every logged survivor row still needed: the newest compacted base (its rows carry
    the last batch folded in as ``batch_id``) plus the change log after it."""
    changes = _logged_changes(spark, target)
    base = _latest_base(spark, target)
    if base is None:
        return changes
    upto, attempt = base
    rows = spark.read.parquet(f"{_base_path(target)}/upto={upto}/attempt={attempt}").select(
        "review_id", "best", "seen", F.lit(upto).alias("batch_id")
    )
    if changes is None:
        return rows
    return rows.unionByName(changes.select("review_id", "best", "seen", "batch_id").where(F.col("batch_id") > upto))


def compact_review_log(spark: SparkSession, target: str) -> int | None:
    """Fold the change log into a new base snapshot with one row per review_id.

    Every batch except the newest logged one is folded in, so a stream writing its next
    batch is unaffected. The base is written to a folder of its own and then marked
    complete; readers switch to it only after the marker exists. Returns the last batch
    folded in (None when there is nothing to fold)."""
    changes = _logged_changes(spark, target)
    if changes is None:
        return None
    newest = changes.agg(F.max("batch_id").alias("b")).first()["b"]
    base = _latest_base(spark, target)
    upto = newest - 1
    if upto < 0 or (base is not None and upto <= base[0]):
        return None
    rows = survivor_log(spark, target).where(F.col("batch_id") <= upto)
    folded = rows.groupBy("review_id").agg(F.min("best").alias("best"), F.max("seen").alias("seen"))
    attempt = "a" + uuid.uuid4().hex
    folded.write.mode("errorifexists").parquet(f"{_base_path(target)}/upto={upto}/attempt={attempt}")
    marker = spark.createDataFrame([(upto, attempt)], "done_upto long, done_attempt string")
    marker.write.mode("errorifexists").parquet(f"{_base_done_path(target)}/upto={upto}/attempt={attempt}")
    return upto


def read_review_table(spark: SparkSession, target: str) -> DataFrame:
    """The current review table: the smallest logged survivor per review_id."""
    rows = survivor_log(spark, target)
    if rows is None:
        raise FileNotFoundError(f"no review changes under {target}")
    best = rows.groupBy("review_id").agg(F.min("best").alias("best"))
    return _flatten(best)


class ReviewTableSink:
    """``foreachBatch`` sink that upserts survivors into the review table's change log."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _append_changes(batch, self.target, batch_id)


def _contributions(best: DataFrame, sign: int) -> DataFrame:
    return best.select(
        F.col("best.business_id").alias("business_id"),
        F.year("best.date").alias("year"),
        F.month("best.date").alias("month"),
        F.col("best.stars").alias("stars"),
        F.lit(sign).alias("sign"),
    )


class MonthlyRatingSink:
    """``foreachBatch`` sink that keeps monthly rating deltas current, retracting the
    contribution of a survivor when a later row of its review_id replaces it."""

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Log first, then work from storage: the log holds this batch and all earlier ones.
        _append_changes(batch, self.target, batch_id)
        current = (
            spark.read.parquet(_changes_path(self.target))
            .where(F.col("batch_id") == batch_id)
            .groupBy("review_id")
            .agg(F.min("best").alias("best"), F.max("seen").alias("seen"))
        )
        repeated = current.where(F.col("seen") > 1).select("review_id")
        logged = survivor_log(spark, self.target)
        earlier = logged.where(F.col("batch_id") < batch_id).join(repeated, "review_id", "left_semi")
        previous = earlier.groupBy("review_id").agg(F.min("best").alias("best"))
        signed = _contributions(current, 1).unionByName(_contributions(previous, -1))
        stars_known = F.col("stars").isNotNull()
        deltas = (
            signed.where(F.col("business_id").isNotNull())
            .groupBy("business_id", "year", "month")
            .agg(
                F.sum(F.when(stars_known, F.col("sign") * F.col("stars"))).alias("star_sum"),
                F.sum(F.when(stars_known, F.col("sign"))).alias("star_count"),
                F.sum("sign").alias("reviews"),
            )
        )
        _write_attempt(deltas, self.target, batch_id)


def _monthly_base_path(target: str) -> str:
    return f"{target.rstrip('/')}/monthly_base"


def _monthly_base_done_path(target: str) -> str:
    return f"{target.rstrip('/')}/monthly_base_done"


def _newest_done(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(upto, attempt) of the newest completed snapshot under a marker folder."""
    done = _read_or_none(spark, path)
    if done is None:
        return None
    row = done.agg(F.min(F.struct((-F.col("upto")).alias("newest_first"), F.col("attempt"))).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    return -row["m"]["newest_first"], row["m"]["attempt"]


def _monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per (business, year, month) sums: the newest monthly base plus the deltas of one
    completed attempt per later batch. Columns include ``batch_id`` (the base's rows carry
    the last batch folded in)."""
    deltas = spark.read.parquet(_deltas_path(target))
    done = spark.read.parquet(_done_path(target)).select("batch_id", "attempt")
    chosen = done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    cols = ["business_id", "year", "month", "star_sum", "star_count", "reviews", "batch_id"]
    rows = deltas.join(chosen, ["batch_id", "attempt"]).select(*cols)
    base = _newest_done(spark, _monthly_base_done_path(target))
    if base is None:
        return rows
    upto, attempt = base
    folded = spark.read.parquet(f"{_monthly_base_path(target)}/upto={upto}/attempt={attempt}")
    return folded.withColumn("batch_id", F.lit(upto)).select(*cols).unionByName(rows.where(F.col("batch_id") > upto))


def compact_monthly_deltas(spark: SparkSession, target: str) -> int | None:
    """Fold the monthly deltas of every batch except the newest into a base snapshot (one
    row per business and month), marked complete after it is written. Returns the last
    batch folded in (None when there is nothing to fold)."""
    done = _read_or_none(spark, _done_path(target))
    if done is None:
        return None
    newest = done.agg(F.max("batch_id").alias("b")).first()["b"]
    base = _newest_done(spark, _monthly_base_done_path(target))
    upto = newest - 1
    if upto < 0 or (base is not None and upto <= base[0]):
        return None
    folded = (
        _monthly_totals(spark, target)
        .where(F.col("batch_id") <= upto)
        .groupBy("business_id", "year", "month")
        .agg(F.sum("star_sum").alias("star_sum"), F.sum("star_count").alias("star_count"), F.sum("reviews").alias("reviews"))
    )
    attempt = "a" + uuid.uuid4().hex
    folded.write.mode("errorifexists").parquet(f"{_monthly_base_path(target)}/upto={upto}/attempt={attempt}")
    marker = spark.createDataFrame([(upto, attempt)], "done_upto long, done_attempt string")
    marker.write.mode("errorifexists").parquet(f"{_monthly_base_done_path(target)}/upto={upto}/attempt={attempt}")
    return upto


def read_monthly_rating(spark: SparkSession, target: str, business: DataFrame) -> DataFrame:
    """Current monthly ratings: the newest base plus the deltas of one completed attempt
    per later batch, summed per month, for businesses of the warehouse."""
    totals = (
        _monthly_totals(spark, target)
        .groupBy("business_id", "year", "month")
        .agg(F.sum("star_sum").alias("s"), F.sum("star_count").alias("n"), F.sum("reviews").alias("r"))
        .where(F.col("r") > 0)
    )
    names = business.select("business_id", F.col("name").alias("business_name"))
    return totals.join(names, "business_id").select(
        "business_id",
        "business_name",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        half_up_quotient(F.col("s"), F.col("n"), 2).alias("rating"),
    )


def run_review_stream(
    spark: SparkSession,
    reviews_path: str,
    elite_years: DataFrame,
    sink,
    checkpoint: str,
    files_per_batch: int | None = None,
    path_glob: str | None = None,
) -> None:
    """Consume every review file currently under ``reviews_path`` into ``sink`` and stop.

    ``trigger(availableNow=True)`` processes what is there in one or more micro-batches
    (``files_per_batch`` caps files per batch) and ends; call it again later to pick up
    new files. Offsets and state live in ``checkpoint``."""
    reader = spark.readStream.schema(REVIEWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    updates = survivor_updates(reader.parquet(reviews_path), elite_years)
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
