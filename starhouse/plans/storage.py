"""Where jobs keep what they write.

Jobs store tables, checkpoints and streaming progress under the shared folder that the
cluster names in ``spark.checkpoint.dir`` (a distributed file system path on a cluster),
never in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (one machine), a new temporary folder
    is used and registered as the checkpoint folder. On a cluster an unset folder is an
    error: a machine-local folder is not visible to other executors."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starhouse-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Stable folder for ``job`` run over ``source_dir`` inside the shared folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/starhouse/{job}/{tag}"
