"""Key audits: the warehouse's declared primary and foreign keys, checked as jobs.

Parquet tables cannot enforce constraints, so the keys a relational target would declare
are verified here. Each check is one aggregation (primary keys) or one anti join (foreign
keys) per table; the results are small and are unioned into one report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def _key_groups(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(any_null, n) per distinct key value, NULL-containing keys included."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(any_null.alias("any_null"), "n")


def primary_key_summary(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: rows with a NULL key column, distinct complete keys held by more than one
    row, and surplus rows (complete-key rows minus distinct complete keys)."""
    groups = _key_groups(table, keys)
    complete = ~F.col("any_null")
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("any_null"), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count(F.when(complete & (F.col("n") > 1), F.lit(1))).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(complete, F.col("n") - 1)), F.lit(0)).alias("surplus_rows"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per warehouse table: NULL key rows and duplicated key values (nine rows)."""
    rows = []
    for name, keys in PRIMARY_KEYS:
        s = primary_key_summary(tables[name], keys)
        rows.append(
            s.select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.col("null_rows").cast("bigint"),
                F.col("duplicate_keys").cast("bigint"),
            )
        )
    return _union(rows)


def _orphans_by_child(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(child, key_column, parent, orphan_rows) for every declared foreign key, with one
    pass over each child table.

    A child's rows are counted per key column and value before they meet the parents' keys, so
    a key held by a large share of the rows is one row in the join."""
    children: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in FOREIGN_KEYS:
        children.setdefault(child, []).append((column, parent))
    per_child = []
    for child, checks in children.items():
        keys = [F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("value")) for c, _ in checks]
        held = tables[child].select(F.inline(F.array(*keys))).where("value is not null")
        held = held.groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("n"))
        known = _union([tables[p].select(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("value")) for c, p in checks])
        orphans = held.join(known, ["key_column", "value"], "left_anti")
        counts = [F.coalesce(F.sum(F.when(F.col("key_column") == c, F.col("n"))), F.lit(0)).alias(c) for c, _ in checks]
        summary = orphans.agg(*counts)
        parents = F.create_map(*[F.lit(x) for column, parent in checks for x in (column, parent)])
        per_child.append(
            summary.unpivot([], [c for c, _ in checks], "key_column", "orphan_rows").select(
                F.lit(child).alias("child"),
                "key_column",
                parents[F.col("key_column")].alias("parent"),
                F.col("orphan_rows").cast("bigint"),
            )
        )
    return _union(per_child)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per declared foreign key: child rows whose key has no parent (eight rows)."""
    return _orphans_by_child(tables)


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All 17 declared keys with their violation counts: for a primary key, NULL-key rows
    plus surplus rows of repeated keys; for a foreign key, orphan rows."""
    rows = []
    for name, keys in PRIMARY_KEYS:
        s = primary_key_summary(tables[name], keys)
        rows.append(
            s.select(
                F.lit(name).alias("table_name"),
                F.lit("primary").alias("kind"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.lit(None).cast("string").alias("parent"),
                (F.col("null_rows") + F.col("surplus_rows")).cast("bigint").alias("violations"),
            )
        )
    rows.append(
        _orphans_by_child(tables).select(
            F.col("child").alias("table_name"),
            F.lit("foreign").alias("kind"),
            F.col("key_column").alias("key_columns"),
            "parent",
            F.col("orphan_rows").alias("violations"),
        )
    )
    return _union(rows)
