"""Gapless numbers for the rows of a table, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.sinks import replace_table

# monotonically_increasing_id is the partition times 2**33 plus the row's place in it.
_PART_BITS = 33


def number_rows(rows: DataFrame, folder: str, name: str, column: str) -> DataFrame:
    """Add ``column`` with the numbers 1 to n. The rows are first stored as table ``name`` under
    ``folder`` together with their places, so that every later read gives the same numbers."""
    held = replace_table(rows.withColumn("_at", F.monotonically_increasing_id()), folder, name)
    held = held.withColumn("_part", F.shiftright("_at", _PART_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = held.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << _PART_BITS) - 1) + 1
    return held.join(F.broadcast(parts), "_part").select(*rows.columns, number.alias(column))
