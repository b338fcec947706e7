"""Relational sources read over JDBC in parallel slices.

A plain ``spark.read.jdbc(url, table)`` reads a whole table in one task. Here a table is
read as several slices, one task each:

* a numeric key uses Spark's own ``column/lowerBound/upperBound/numPartitions`` split;
* a string key (the warehouse's ids are strings) uses one WHERE predicate per slice,
  built by :func:`string_slices` so that every row falls in exactly one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def string_slices(column: str, boundaries: Sequence[str]) -> list[str]:
    """WHERE predicates that split a string column into ``len(boundaries) + 2`` slices:
    below the first boundary, between consecutive ones, at or above the last, and NULL.

    A slice takes what is below its own boundary and at or above every earlier one, so each
    row is read exactly once under any total order of strings, even one in which the
    boundaries are not ascending: the database may compare by its own collation."""
    bounds = sorted(set(boundaries))
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    above = [f"{column} >= {_quote(b)}" for b in bounds]
    preds = [" AND ".join([*above[:i], f"{column} < {_quote(b)}"]) for i, b in enumerate(bounds)]
    preds.append(" AND ".join(above))
    preds.append(f"{column} IS NULL")
    return preds


# Url-safe id alphabet in byte order; boundaries are drawn from it.
ID_ALPHABET = "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"


def id_boundaries(slices: int, alphabet: str = ID_ALPHABET) -> list[str]:
    """``slices - 1`` boundaries spreading ids that start with a character of ``alphabet``
    evenly over ``slices`` ranges, using two-character prefixes."""
    if slices < 2:
        return []
    space = [a + b for a in alphabet for b in alphabet]
    step = len(space) / slices
    return [space[int(round(i * step))] for i in range(1, slices)]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    columns: Sequence[str] | None = None,
    string_key: str | None = None,
    slices: int = 8,
    numeric_key: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in parallel slices and keep ``columns``.

    Give ``numeric_key`` with bounds for a numeric split, or ``string_key`` for predicate
    slices over a string key. ``properties`` carries the driver, user and password that the
    caller supplies; nothing is hard-coded here."""
    source = table if not columns else f"(SELECT {', '.join(columns)} FROM {table}) src"
    props = dict(properties)
    if numeric_key is not None:
        df = spark.read.jdbc(
            url,
            source,
            column=numeric_key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=slices,
            properties=props,
        )
    elif string_key is not None:
        preds = string_slices(string_key, id_boundaries(slices))
        df = spark.read.jdbc(url, source, predicates=preds, properties=props)
    else:
        df = spark.read.jdbc(url, source, properties=props)
    return df


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str], column_types: str | None = None
) -> None:
    """Replace ``table`` with the rows of ``df`` (drop, create, insert in batches, one
    transaction per partition). ``column_types`` overrides created column types, for
    example ``"name VARCHAR(4000)"``."""
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties))
