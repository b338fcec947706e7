"""File sources: Parquet tables and JSON lines, always under a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.schemas import SOURCE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan Parquet with a declared schema; Spark splits the files into parallel tasks and
    pushes column and nested-field pruning and filters into the scan."""
    return spark.read.schema(schema).parquet(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan JSON lines (one object per line). With a schema there is no inference pass;
    without one Spark infers it, which costs a full extra read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json(spark: SparkSession, path: str, schema, folder: str) -> DataFrame:
    """JSON lines as Parquet in the new ``folder``, read back: a table that several others are
    built from is then parsed once, and they read only the columns they need."""
    read_json(spark, path, schema).write.mode("errorifexists").parquet(folder)
    return read_parquet(spark, folder, schema)


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw input ``name`` in a folder holding one ``<name>.<fmt>`` per input."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def file_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when files under ``paths`` are replaced, added or removed. Only
    their names, sizes and times are looked at."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    return "-".join(map(str, state.agg(F.count("h"), F.sum("h")).first()))


@dataclass(frozen=True)
class Sources:
    """The five raw inputs of the warehouse, as lazy DataFrames."""

    businesses: DataFrame
    checkins: DataFrame
    reviewers: DataFrame
    elite_years: DataFrame
    reviews: DataFrame


class SourceFolder:
    """The five raw inputs of a folder holding one ``<name>.parquet`` per input. Each
    table is declared on first use, so a job lists only the files it reads."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_parquet(self._spark, source_path(self._dir, name), SOURCE_SCHEMAS[name])
        return self._tables[name]

    def state(self) -> str:
        """A short text that changes when the folder's files do."""
        return file_state(self._spark, [source_path(self._dir, name) for name in SOURCE_SCHEMAS])

    businesses = property(lambda self: self._table("businesses"))
    checkins = property(lambda self: self._table("checkins"))
    reviewers = property(lambda self: self._table("reviewers"))
    elite_years = property(lambda self: self._table("elite_years"))
    reviews = property(lambda self: self._table("reviews"))


def load_sources(spark: SparkSession, source_dir: str) -> SourceFolder:
    """Declare the five Parquet inputs found in ``source_dir``. Nothing is read until a
    job uses a table, and then only the columns it needs."""
    return SourceFolder(spark, source_dir)


# Anything that exposes the five raw inputs as DataFrame attributes.
RawInputs = Sources | SourceFolder
