"""The reports that take a parameter, as tables that SQL queries can call by name.

Each is a SQL table function over the stored tables, so `SELECT * FROM yearly_reviews('PA')` can be
filtered, joined and grouped like any table, and the optimizer sees through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.quality import column_totals
from starhouse.plans.load import name_warehouse
from starhouse.plans.warehouse import Warehouse

# Ratings are rounded half up, from exact decimals or whole numbers.
REPORT_FUNCTIONS = {
    "category_rating_points": """(wanted BIGINT) RETURNS TABLE (rating INT, review_count BIGINT) RETURN
        SELECT DISTINCT CAST(round(CAST(t.average_stars AS DECIMAL(19, 4)), 0) AS INT), t.review_count
        FROM tendency t LEFT SEMI JOIN business_category c ON c.business_id = t.business_id AND c.category_id = wanted""",
    "state_business_count": """(wanted STRING) RETURNS TABLE (businesses BIGINT) RETURN
        SELECT count(*) FROM business b WHERE b.state = wanted""",
    "state_avg_review_count": """(wanted STRING) RETURNS TABLE (avg_reviews DOUBLE) RETURN
        SELECT sum(b.review_count) / nullif(count(b.review_count), 0) FROM business b WHERE b.state = wanted""",
    "state_elite_members": """(wanted STRING) RETURNS TABLE (businesses BIGINT, avg_elite_members DOUBLE) RETURN
        SELECT count(*), sum(t.elite_count) / nullif(count(t.elite_count), 0)
        FROM tendency t LEFT SEMI JOIN business b ON b.business_id = t.business_id AND b.state = wanted""",
    "monthly_rating": """(wanted STRING) RETURNS TABLE (business_id STRING, business_name STRING, year INT, month INT, rating DOUBLE) RETURN
        SELECT b.business_id, b.name, year(r.date), month(r.date),
               (200 * sum(r.stars) + count(r.stars)) DIV nullif(2 * count(r.stars), 0) / 100
        FROM business b JOIN review r ON r.business_id = b.business_id WHERE b.name = wanted
        GROUP BY b.business_id, b.name, year(r.date), month(r.date)""",
    "yearly_reviews": """(wanted STRING) RETURNS TABLE (reviews BIGINT, year INT, state STRING) RETURN
        SELECT count(*), year(r.date), b.state
        FROM review r JOIN business b ON b.business_id = r.business_id WHERE b.state = wanted GROUP BY year(r.date), b.state""",
}


def create_report_functions(wh: Warehouse) -> None:
    """Make the stored tables readable by name, and the reports callable, in the session's catalog."""
    name_warehouse(wh)
    for name, definition in REPORT_FUNCTIONS.items():
        wh.business.sparkSession.sql(f"CREATE OR REPLACE FUNCTION {name}{definition}")


def call_report(spark: SparkSession, name: str, value: str | int) -> DataFrame:
    """The rows of one report; the value is passed as a parameter, never as SQL text."""
    if name not in REPORT_FUNCTIONS:
        raise KeyError(name)
    return spark.sql(f"SELECT * FROM {name}(:value)", args={"value": value})


def call_totals(spark: SparkSession, calls: list[tuple[str, str, str | int]]) -> DataFrame:
    """Control totals of several calls (report, how the parameter is shown, its value), one row per column."""
    totals = [
        column_totals(call_report(spark, name, value)).select(
            F.lit(name).alias("report"), F.lit(shown).alias("parameter"), "column_name", F.col("row_count").alias("result_rows"), "filled", "total"
        )
        for name, shown, value in calls
    ]
    return reduce(DataFrame.unionByName, totals)
