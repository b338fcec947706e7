import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starhouse.operators.sinks import (
    commit_load,
    conform_types,
    latest_load,
    new_version,
    read_table,
    replace_table,
    write_versioned,
)
from starhouse.sources import read_json, string_slices
from starhouse.sources.relational import id_boundaries
from starhouse.sources.schemas import CHECKINS
from tests.conftest import data_dir


def test_json_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "checkins.json")
    # made-up check-in records, one repeated, one missing a field
    records = [
        {"business_id": "b1", "date": "2020-01-01 10:00:00, " * 50 + "2020-01-02 10:00:00"},
        {"business_id": "b1", "date": "2020-01-01 10:00:00"},
        {"business_id": "b1", "date": "2020-01-01 10:00:00"},
        {"business_id": "b2"},
    ]
    with open(path, "w") as out:
        out.write("\n".join(json.dumps(r) for r in records))
    df = read_json(spark, path, CHECKINS)
    got = sorted((r.business_id, r.date) for r in df.collect())
    assert got == sorted((r["business_id"], r.get("date")) for r in records)


def test_string_slices_read_each_row_once(spark):
    reviewers = spark.read.parquet(f"{data_dir('odd')}/reviewers.parquet").select("user_id")
    extra = spark.createDataFrame([(None,), ("",), ("~~",), ("A",)], "user_id string")
    table = reviewers.unionByName(extra)
    preds = string_slices("user_id", id_boundaries(8))
    sliced = None
    for p in preds:
        part = table.where(F.expr(p))
        sliced = part if sliced is None else sliced.unionByName(part)
    assert sorted(map(tuple, sliced.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_replace_table_replaces_and_ignores_uncommitted(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    replace_table(first, scratch, "t")
    replace_table(second, scratch, "t")
    assert [tuple(r) for r in read_table(spark, scratch, "t").collect()] == [(3, "c")]
    replace_table(second, scratch, "t")
    assert read_table(spark, scratch, "t").count() == 1
    # A version whose write finished but was never committed stays invisible.
    write_versioned(first, scratch, "t", new_version())
    assert [tuple(r) for r in read_table(spark, scratch, "t").collect()] == [(3, "c")]


def test_multi_table_version_commits_together(spark, scratch):
    df = spark.createDataFrame([(1,)], "id int")
    v1 = new_version()
    paths = {"a": write_versioned(df, scratch, "a", v1), "b": write_versioned(df, scratch, "b", v1)}
    counts = commit_load(spark, scratch, v1, paths)
    assert sorted(map(tuple, counts.collect())) == [("a", 1), ("b", 1)]
    v2 = new_version()
    write_versioned(df, scratch, "a", v2)  # stopped before b and the commit
    assert latest_load(spark, scratch) == v1


def test_conform_types(spark):
    df = spark.createDataFrame([(True, 31.17875, "x", 7), (None, -75.67045, None, None)], "f boolean, d double, s string, i int")
    out = conform_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "decimal(19,4)", "string", "int"]
    rows = out.collect()
    assert (rows[0].f, float(rows[0].d), rows[1].f, float(rows[1].d)) == (1, 31.1788, None, -75.6705)
    too_long = spark.createDataFrame([("a" * 4001,)], "s string")
    with pytest.raises(Exception):
        conform_types(too_long).collect()
    assert conform_types(spark.createDataFrame([("a" * 4000,)], "s string")).count() == 1


def test_checkin_ids_keep_every_record(spark):
    from starhouse.plans import jobs

    src = data_dir("odd")
    got = jobs.dim_checkin(spark, src)
    assert got.select("checkin_id").distinct().count() == got.count()
    source = spark.read.parquet(f"{src}/checkins.parquet").select("business_id", "date")
    assert sorted(map(tuple, got.drop("checkin_id").collect()), key=str) == sorted(map(tuple, source.collect()), key=str)


def _slice_of(value, boundaries, order=lambda text: text):
    """Which slice a value falls in, by evaluating the predicates in plain Python; ``order``
    gives what a database compares texts by."""
    hits = []
    for i, pred in enumerate(string_slices("k", boundaries)):
        if pred == "k IS NULL":
            ok = value is None
        elif pred == "k IS NOT NULL":
            ok = value is not None
        elif value is None:
            ok = False
        else:
            ok = True
            for part in pred.split(" AND "):
                op, literal = part.split(" ", 2)[1], part.split(" ", 2)[2][1:-1].replace("''", "'")
                ok = ok and (order(value) < order(literal) if op == "<" else order(value) >= order(literal))
        if ok:
            hits.append(i)
    return hits


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=4), max_size=6), st.one_of(st.none(), st.text(max_size=6)))
def test_every_value_falls_in_exactly_one_slice(boundaries, value):
    assert len(_slice_of(value, boundaries)) == 1
    assert len(_slice_of(value, boundaries, str.casefold)) == 1


def test_ids_fall_in_one_slice_without_regard_to_case():
    for value in (a + b for a in "-09AZ_az" for b in "-5Mm_z"):
        assert len(_slice_of(value, id_boundaries(8), str.casefold)) == 1


def test_command_line_load_keys_and_report(spark, scratch):
    from starhouse.__main__ import main

    target = os.path.join(scratch, "warehouse")
    assert main(["load", "--source", data_dir("sf0.001"), "--target", target]) == 0
    assert main(["keys", "--target", target]) == 0
    out = os.path.join(scratch, "report")
    assert main(["report", "rating_by_state", "--source", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["state", "rating"]
    assert main(["report", "no_such_job", "--source", data_dir("sf0.001"), "--output", out + "2"]) == 2


def test_jdbc_export_conforms_every_table(spark, monkeypatch):
    from starhouse.plans import load
    from starhouse.plans.warehouse import Warehouse
    from tests.fixture import golden_sources

    written = {}

    def capture(df, url, table, properties, column_types=None):
        written[table] = (df.schema, column_types, properties)

    monkeypatch.setattr(load, "write_jdbc", capture)
    # made-up connection settings; nothing is contacted
    props = {"driver": "org.example.Driver", "user": "u", "password": "p"}
    load.export_warehouse_jdbc(Warehouse.from_sources(golden_sources(spark)), "jdbc:example://host/db", props)
    assert sorted(written) == sorted(
        ["category", "business", "business_category", "service", "accessibility", "restaurant", "review", "elite",
         "tendency"]
    )
    for table, (schema, column_types, properties) in written.items():
        assert not {f.dataType.typeName() for f in schema.fields} & {"boolean", "double", "float"}, table
        strings = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
        assert column_types == ", ".join(f"{s} VARCHAR(4000)" for s in strings)
        assert properties == props


def test_read_jdbc_uses_slices(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from starhouse.sources import read_jdbc

    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        calls.append(dict(table=table, column=column, bounds=(lowerBound, upperBound, numPartitions),
                          predicates=predicates))
        return spark.range(1)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    read_jdbc(spark, "jdbc:example://h/db", "reviewers", {}, ["user_id", "average_stars", "useful"], "user_id", 4)
    read_jdbc(spark, "jdbc:example://h/db", "elite", {}, numeric_key="year", lower_bound=2005, upper_bound=2022)
    assert calls[0]["table"] == "(SELECT user_id, average_stars, useful FROM reviewers) src"
    assert calls[0]["predicates"] == string_slices("user_id", id_boundaries(4))
    assert len(calls[0]["predicates"]) == 5
    assert calls[1]["column"] == "year" and calls[1]["bounds"] == (2005, 2022, 8)
