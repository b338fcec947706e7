"""Skew-safe building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies generated from one input row in one task.
COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_column: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Emit each row ``count_column`` times (0 or less: not at all), then drop the column.

    A row with a huge count is first cut into chunks of at most ``chunk`` copies, and the
    chunks are spread over the cluster by a round-robin repartition before they are
    expanded, so no task materialises more than ``chunk`` copies of one row at once."""
    n = F.col(count_column)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("int")))
    )
    size = F.least(F.lit(chunk), n - F.col("_chunk") * F.lit(chunk)).cast("int")
    spread = chunks.withColumn("_size", size).repartition(*[F.col(c) for c in df.columns], F.col("_chunk"))
    expanded = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
    return expanded.drop("_chunk", "_size", "_copy", count_column)
