"""Small helpers that the text operators share: cutting lineage and extending frames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Where it is absent and Spark runs on one machine, a new temporary one."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return folder or tempfile.mkdtemp(prefix="starhouse-")


def _checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(spark))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and keep its rows in the shared folder of `spark.checkpoint.dir`.

    Later steps read those files, so a lost executor costs only a new read. Where the setting
    is absent and Spark runs on one machine, a new temporary folder takes its place."""
    _checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Like `stored`, for columns that Parquet can hold: smaller files, which later steps read in few tasks."""
    path = f"{_checkpoint_folder(frame.sparkSession)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_results(
    frame: DataFrame, results: str, work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, dict]]], drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add the columns `results` (a DDL schema) that `work` computes batch by batch.

    `work` yields each batch it has read, whole or cut, with the new columns as a dict.
    A column of `frame` with the name of a result is replaced; those in `drop` are left out."""
    added = T.StructType.fromDDL(results)
    kept = [f for f in frame.schema.fields if f.name.lower() not in {x.lower() for x in (*added.names, *drop)}]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in work(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(columns[n] for n in added.names)], [*names, *added.names])
        pa.default_memory_pool().release_unused()  # the process waits for another task, maybe of another step

    return frame.mapInArrow(run, T.StructType([*kept, *added.fields]))
