"""Sinks: type conforming, all-or-nothing table replacement and clustered layouts.

Replacement without a transactional table format works by versions. A table's rows are
written to a new ``version=<id>`` folder, and only when that write has finished is a
commit record written next to it. Readers take the newest committed version, so a job
stopped midway leaves the previous contents visible and never a mix; nothing is deleted
or overwritten in place. A warehouse load commits all nine tables with one record, which
names the folders of each table: an update adds a folder to a table that only grows, and
names the old ones of a table that it leaves alone.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType

MAX_STRING_CHARS = 4000


def conform_types(df: DataFrame) -> DataFrame:
    """Conform a table to the storage types of a relational target: booleans become int
    1/0, floats and doubles ``decimal(19,4)`` (half-up at the 4th decimal of the shortest
    decimal form), and strings longer than 4000 characters fail the job instead of being
    cut. Other columns are unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            c = c.cast("int")
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = c.cast("decimal(19,4)")
        elif isinstance(field.dataType, StringType):
            too_long = F.length(c) > MAX_STRING_CHARS
            label = F.lit(f"{field.name} longer than {MAX_STRING_CHARS} characters: ")
            message = F.concat(label, F.substring(c, 1, 40))
            c = F.when(too_long, F.raise_error(message).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def jdbc_column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` value declaring every string column ``VARCHAR(4000)``."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return ", ".join(f"{name} VARCHAR({MAX_STRING_CHARS})" for name in strings)


def new_version() -> str:
    """A version id that sorts by creation time and is unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/tables/{name}/version={version}"


def _write_new(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


_COMMIT_SCHEMA = "table_name string, row_count bigint"
_RECORD_SCHEMA = f"{_COMMIT_SCHEMA}, folders array<string>, brought array<string>, version string"


def _commit(path: str, counts: DataFrame) -> None:
    counts.withColumn("row_count", F.col("row_count").cast("bigint")).coalesce(1).write.mode("errorifexists").parquet(path)


def _row_counts(spark: SparkSession, paths: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """(table_name, row_count) read back from written tables."""
    frames = [
        read_folders(spark, p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _latest(spark: SparkSession, commits: str) -> str | None:
    """Newest committed version under ``commits`` (one short string to the driver)."""
    try:
        versions = spark.read.schema(_COMMIT_SCHEMA + ", version string").parquet(commits)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = versions.agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]


def read_folders(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """The rows of one folder, or of all folders of a table that grew."""
    return spark.read.parquet(folders) if isinstance(folders, str) else spark.read.parquet(*folders)


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``root`` with the rows of ``df``, all or nothing, and
    return the table read back."""
    spark = df.sparkSession
    version = new_version()
    path = table_path(root, name, version)
    _write_new(df, path)
    _commit(f"{root.rstrip('/')}/commits/{name}/version={version}", _row_counts(spark, {name: path}))
    return spark.read.parquet(path)


def name_table(stored: DataFrame, name: str) -> None:
    """Make stored rows readable as ``name`` in the session's catalog. The view is switched to
    them in one step, so readers by name see the old contents or the new ones, never both."""
    spark = stored.sparkSession
    folders = sorted({file.rsplit("/", 1)[0] for file in stored.inputFiles()})
    rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in folders)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {rows}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed contents of table ``name`` under ``root``."""
    version = _latest(spark, f"{root.rstrip('/')}/commits/{name}")
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(table_path(root, name, version))


def write_versioned(df: DataFrame, root: str, name: str, version: str) -> str:
    """Write one table of a multi-table version (committed later by :func:`commit_load`)."""
    path = table_path(root, name, version)
    _write_new(df, path)
    return path


def commit_load(
    spark: SparkSession, root: str, version: str, paths: Mapping[str, str | Sequence[str]], brought: Sequence[str] = ()
) -> DataFrame:
    """Commit a multi-table version after all its tables are written; returns the row
    counts read back from the written tables. ``brought`` names the inputs it holds."""
    commit = f"{root.rstrip('/')}/loads/version={version}"
    below = {n: [x.removeprefix(root.rstrip("/")) for x in ([p] if isinstance(p, str) else p)] for n, p in paths.items()}
    folders = F.create_map(*[x for n, own in below.items() for x in (F.lit(n), F.array(*map(F.lit, own)))])
    inputs = F.array(*map(F.lit, brought)).cast("array<string>")
    counts = _row_counts(spark, paths).withColumn("folders", folders[F.col("table_name")])
    _commit(commit, counts.withColumn("brought", inputs))
    return spark.read.schema(_COMMIT_SCHEMA).parquet(commit)


def latest_load(spark: SparkSession, root: str) -> str | None:
    return _latest(spark, f"{root.rstrip('/')}/loads")


@dataclass(frozen=True)
class LoadRecord:
    """What a committed load consists of: the folders of each table, and the inputs it holds."""

    version: str
    folders: dict[str, list[str]]
    brought: list[str]


def load_record(spark: SparkSession, root: str) -> LoadRecord | None:
    """The record of the newest committed load under ``root`` (one short row per table)."""
    version = latest_load(spark, root)
    if version is None:
        return None
    rows = spark.read.schema(_RECORD_SCHEMA).parquet(f"{root.rstrip('/')}/loads").where(F.col("version") == version).collect()
    top = root.rstrip("/")
    folders = {r.table_name: [top + f for f in r.folders or [table_path("", r.table_name, version)]] for r in rows}
    return LoadRecord(version, folders, rows[0].brought or [])


def with_bloom_filters(writer, columns: Sequence[str]):
    """Ask the Parquet writer for bloom filters on ``columns``, sized from the values each
    row group actually holds (a fixed-size filter costs about 1 MB per column and row
    group, whatever the number of values)."""
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if columns:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    return writer


def write_clustered(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    lookup_columns: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Store ``df`` clustered on ``keys`` and return it read back.

    Rows are range-partitioned on all of ``keys`` (sampled boundaries) and sorted inside
    each file, so every file and row group covers a narrow key range and a lookup by the
    leading key reads little data. Partitioning on the full key list splits a leading
    key that holds a large share of the rows over several files instead of one task.
    ``lookup_columns`` get Parquet bloom filters for point lookups on the other keys."""
    spark = df.sparkSession
    # Without an explicit count, adaptive execution sizes the ranges from the data.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    clustered = ranged.sortWithinPartitions(*keys)
    with_bloom_filters(clustered.write.mode("errorifexists"), lookup_columns).parquet(path)
    return spark.read.parquet(path)
