"""Full refresh of the warehouse, key declaration and clustered storage.

``load_warehouse`` builds the nine tables from the raw inputs and replaces the stored
warehouse as one version: readers keep seeing the previous version until all nine
tables are written and the load is committed. Tables that feed the fact (review, elite,
business_category, business) are read back from storage for it, which cuts their
lineage and avoids computing the review table twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import dimensions as dims
from starhouse.operators.facts import fact_tendency
from starhouse.operators.integrity import key_violations
from starhouse.operators.quality import column_totals
from starhouse.operators.sinks import (
    commit_load,
    conform_types,
    jdbc_column_types,
    load_record,
    name_table,
    new_version,
    read_folders,
    replace_table,
    write_clustered,
    write_versioned,
)
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.files import RawInputs
from starhouse.sources.relational import write_jdbc
from starhouse.sources.schemas import WAREHOUSE_TABLES


@dataclass
class LoadResult:
    version: str
    row_counts: DataFrame
    warehouse: Warehouse
    checkins: DataFrame
    checkin_rows: int


# What updates need besides the nine tables: reviews whose author isn't elite yet, and each elite author's first year.
UPKEEP_TABLES = ("waiting_review", "elite_author")


def load_warehouse(
    sources: RawInputs, root: str, parallel_writes: int = 4, updatable: bool = False, source_state: str = ""
) -> LoadResult:
    """Build and replace all nine tables under ``root``; return the committed row counts.

    The eight tables that do not depend on each other are written as concurrent Spark
    jobs (``parallel_writes`` at a time), so small dimension jobs do not leave the
    cluster idle; the fact is then built from the stored review, elite, bridge and
    business tables. The check-in log gets its ids (``dim_checkin``) and is counted, but not
    written: no warehouse table refers to it. ``updatable`` also stores what
    :func:`plans.update.update_warehouse` needs; ``source_state`` is kept with the commit record."""
    spark = sources.businesses.sparkSession
    b = sources.businesses
    version = new_version()
    independent = {
        "category": dims.dim_category(b),
        "business": dims.dim_business(b),
        "business_category": dims.bridge_business_category(b),
        "service": dims.dim_service(b),
        "accessibility": dims.dim_accessibility(b),
        "restaurant": dims.dim_restaurant(b),
        "review": dims.dim_review(sources.reviews, sources.elite_years),
        "elite": dims.dim_elite(sources.elite_years, sources.reviewers),
    }
    if updatable:
        independent["waiting_review"] = dims.waiting_reviews(sources.reviews, sources.elite_years)
        independent["elite_author"] = dims.elite_first_year(sources.elite_years)
    checkins = dims.dim_checkin(sources.checkins)
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        counted = pool.submit(lambda: checkins.agg(F.count("checkin_id")).first()[0])
        futures = {n: pool.submit(write_versioned, df, root, n, version) for n, df in independent.items()}
        paths = {n: f.result() for n, f in futures.items()}
        checkin_rows = counted.result()
    stored = {n: spark.read.parquet(p) for n, p in paths.items()}
    fact = fact_tendency(stored["business"], stored["review"], stored["elite"], stored["business_category"])
    paths["tendency"] = write_versioned(fact, root, "tendency", version)
    counts = commit_load(spark, root, version, paths, [source_state]).where(~F.col("table_name").isin(*UPKEEP_TABLES))
    warehouse = Warehouse.from_tables({n: spark.read.parquet(p) for n, p in paths.items()})
    return LoadResult(version, counts, warehouse, checkins, checkin_rows)


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The newest committed warehouse under ``root``."""
    record = load_record(spark, root)
    if record is None:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    return Warehouse.from_tables({n: read_folders(spark, record.folders[n]) for n in WAREHOUSE_TABLES})


def name_warehouse(wh: Warehouse) -> None:
    """Make the nine stored tables readable by their names in the session's catalog."""
    for name, table in wh.tables().items():
        name_table(table, name)


# Lookup layouts: (table, clustering keys, other key columns with bloom filters).
CLUSTERED_LAYOUTS = (
    ("business_category", ("business_id", "category_id"), ("category_id",)),
    ("review", ("business_id", "user_id"), ("user_id", "review_id")),
    (
        "tendency",
        ("business_id", "service_id", "restaurant_id", "accessibility_id"),
        ("service_id", "restaurant_id", "accessibility_id"),
    ),
)


def store_clustered(wh: Warehouse, root: str, partitions: int | None = None) -> dict[str, DataFrame]:
    """Store the bridge, review and fact tables clustered on their lookup keys under a
    new folder of ``root`` (three concurrent Spark jobs); returns the tables read back."""
    version = new_version()
    with ThreadPoolExecutor(max_workers=len(CLUSTERED_LAYOUTS)) as pool:
        futures = {}
        for name, keys, lookups in CLUSTERED_LAYOUTS:
            path = f"{root.rstrip('/')}/clustered/{name}/version={version}"
            futures[name] = pool.submit(write_clustered, wh[name], path, keys, lookups, partitions)
        return {name: f.result() for name, f in futures.items()}


def declare_warehouse_keys(wh: Warehouse, root: str) -> DataFrame:
    """Check the 9 primary and 8 foreign keys of a stored warehouse (17 rows, violations
    reported, nothing failed) and store the lookup tables clustered on their keys."""
    store_clustered(wh, root)
    return key_violations(wh.tables())


# Names of the column types in a relational target.
STORAGE_TYPES = {
    "boolean": "NUMBER(1)",
    "int": "NUMBER(10)",
    "bigint": "NUMBER(19)",
    "double": "NUMBER(19, 4)",
    "string": "VARCHAR2(4000)",
    "date": "DATE",
}
SURROGATE_KEYS = ("category_id", "service_id", "accessibility_id", "restaurant_id")


def export_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Replace the nine exported tables under ``root``, each conformed to its storage types, and
    report every column: its type, the table's rows, filled values and the sum of its numbers.

    Surrogate keys have no meaningful sum and get none. A string over 4000 characters fails the
    export; a table whose export failed keeps its previous contents."""
    reports = []
    for name in WAREHOUSE_TABLES:
        kinds = {f.name: STORAGE_TYPES[f.dataType.simpleString()] for f in wh[name].schema.fields}
        types = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
        exported = replace_table(conform_types(wh[name]), root, name)
        reports.append(
            column_totals(exported).select(
                F.lit(name).alias("table_name"),
                "column_name",
                types[F.col("column_name")].alias("storage_type"),
                "row_count",
                "filled",
                F.when(~F.col("column_name").isin(*SURROGATE_KEYS), F.col("total")).alias("total"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def business_profile(wh: Warehouse) -> DataFrame:
    """Per business, what the stored tables say of it: opening at weekends, services and measures,
    looked up through the fact's keys."""
    service = wh.service.select("service_id", "Wifi")
    accessibility = wh.accessibility.select("accessibility_id", "WheelchairAccessible")
    restaurant = wh.restaurant.select("restaurant_id", "RestaurantsDelivery")
    fact = wh.tendency.select(
        "business_id", "service_id", "accessibility_id", "restaurant_id", "category_count", "average_stars", "elite_count"
    )
    return (
        wh.business.select("business_id", "name", "Saturday", "Sunday")
        .join(fact, "business_id", "left")
        .join(service, "service_id", "left")
        .join(accessibility, "accessibility_id", "left")
        .join(restaurant, "restaurant_id", "left")
        .select(
            "business_id", "name", "Saturday", "Sunday", "Wifi", "WheelchairAccessible", "RestaurantsDelivery",
            "category_count", "average_stars", "elite_count",
        )
    )


def export_warehouse_jdbc(wh: Warehouse, url: str, properties: dict[str, str]) -> None:
    """Write the nine tables to a relational database, each conformed to its storage
    types first (flags 0/1, decimals with 4 places, strings of at most 4000 characters;
    a longer string fails the write instead of being cut). Each table is replaced.

    Relational targets have no multi-table atomic replace: a failed export can leave some
    tables new and some old. Export from a committed warehouse version and rerun on
    failure; the rerun replaces every table again."""
    for name in WAREHOUSE_TABLES:
        table = conform_types(wh[name])
        write_jdbc(table, url, name, properties, jdbc_column_types(table))
