"""Contiguous shards of near-equal size, cut from global prefix sums.

Rows keep the order in which the frame holds them. Each partition is seen as runs of at most
65,536 rows; the sizes of runs and partitions are summed, and from these totals every run knows
how many rows and bytes lie before it. So a row's global offset needs only the rows of its own
run, however the input is spread, and equal steps along the offsets are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.frames import stored

# A row's number from monotonically_increasing_id is its partition times 2**33 plus its place there.
PARTITION_BITS = 33
RUN_BITS = 16
RESULTS = ("size", "shard", "slot")


def run_offsets(runs: DataFrame) -> DataFrame:
    """(run, bytes_before, rows_before, all_bytes) from the (run, bytes, rows) of every run.

    Only one row per partition is summed in a single task."""
    runs = runs.withColumn("part", F.shiftright("run", PARTITION_BITS - RUN_BITS))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_part, over_parts = earlier(Window.partitionBy("part").orderBy("run")), earlier(Window.orderBy("part"))
    before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = runs.groupBy("part").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).select(
        "part",
        before("bytes", over_parts).alias("part_bytes"),
        before("rows", over_parts).alias("part_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    own = runs.select("part", "run", before("bytes", in_part).alias("run_bytes"), before("rows", in_part).alias("run_rows"))
    return own.join(F.broadcast(parts), "part").select(
        "run", (F.col("part_bytes") + F.col("run_bytes")).alias("bytes_before"), (F.col("part_rows") + F.col("run_rows")).alias("rows_before"), "all_bytes"
    )


def assign_shards(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """Add size, shard (0 to `shards` - 1) and slot (the place in the shard, gapless from 0) to `rows`.

    Shards are contiguous in the order of the frame, and each departs from an equal share of the
    summed `size` by less than the largest row. A row goes where its middle falls. A null or
    negative size counts as 0; if all sizes are 0, every row is in shard 0. Repeated rows each
    take their own place; an empty table stays empty; columns named like a result are replaced.
    The order is read once and kept in the shared folder, so a lost executor changes nothing."""
    kept = [c for c in rows.columns if c.lower() not in RESULTS]
    size = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    held = stored(rows.select(F.struct("*").alias("row"), size.alias("size"), F.monotonically_increasing_id().alias("at")))
    held = held.withColumn("run", F.shiftright("at", RUN_BITS))
    runs = held.groupBy("run").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("size").over(Window.partitionBy("run").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        held.join(stored(run_offsets(runs)), "run")
        .withColumn("middle", 2 * (F.col("bytes_before") + before) + F.col("size"))
        .withColumn("shard", F.coalesce(F.expr(f"middle * {shards} div nullif(2 * all_bytes, 0)"), F.lit(0)).cast("int"))
        .withColumn("number", F.col("rows_before") + F.col("at").bitwiseAND((1 << RUN_BITS) - 1))
    )
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    slot = (F.col("number") - F.col("first")).alias("slot")
    return placed.join(F.broadcast(first), "shard").select(*[F.col("row")[c].alias(c) for c in kept], "size", "shard", slot)


def write_shards(rows: DataFrame, size: Column, shards: int, path: str) -> DataFrame:
    """Write `rows` to one folder per shard under `path`, in order, and return them read back.

    A shard is split over several files where it is large; `path` must not exist yet."""
    ordered = assign_shards(rows, size, shards).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.parquet(path)
