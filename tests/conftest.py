import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("businesses", "checkins", "reviewers", "elite_years", "reviews", "category_parents")


def data_dir(name: str) -> str:
    """A folder of the test data named by TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("starhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starhouse-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="starhouse-test-")


def duck(source_dir: str):
    con = duckdb.connect()
    for t in (t for t in RAW_TABLES if os.path.exists(f"{source_dir}/{t}.parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def normalise(rows):
    """Rows as sortable tuples, floats to 9 decimals and decimals as floats."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif v is not None and type(v).__name__ == "Decimal":
                v = float(v)
            vals.append(v)
        out.append(tuple(vals))

    def key(t):
        return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0) for x in t)

    return sorted(out, key=key)
