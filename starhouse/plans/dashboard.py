"""The dashboard's twenty reports over one warehouse, by name and with the caller's parameters."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.keys import surrogate_key_value
from starhouse.operators.dimensions import CATEGORY_NS
from starhouse.operators.quality import column_totals
from starhouse.operators.sinks import name_table, replace_table
from starhouse.plans import reports
from starhouse.plans.warehouse import Warehouse


@dataclass(frozen=True)
class Selection:
    """What the drill-downs show: a state, a category label and a business name. A value that
    no row has gives an empty or zero result."""

    state: str
    category: str
    business_name: str


REPORTS: dict[str, Callable[[Warehouse, Selection], DataFrame]] = {
    "card_acceptance_by_rating": lambda wh, _: reports.card_acceptance_by_rating(wh),
    "rating_by_category": lambda wh, _: reports.rating_by_category(wh),
    "category_rating_points": lambda wh, s: reports.category_rating_points(wh, surrogate_key_value(s.category, CATEGORY_NS)),
    "rating_by_state": lambda wh, _: reports.rating_by_state(wh),
    "state_business_count": lambda wh, s: reports.state_business_count(wh, s.state),
    "state_avg_review_count": lambda wh, s: reports.state_avg_review_count(wh, s.state),
    "state_elite_members": lambda wh, s: reports.state_elite_members(wh, s.state),
    "monthly_rating": lambda wh, s: reports.monthly_rating(wh, s.business_name),
    "rating_by_wheelchair_access": lambda wh, _: reports.rating_by_wheelchair_access(wh),
    "rating_by_service_count": lambda wh, _: reports.rating_by_service_count(wh),
    "rating_by_wifi": lambda wh, _: reports.rating_by_wifi(wh),
    "reviews_by_wifi": lambda wh, _: reports.reviews_by_wifi(wh),
    "rating_by_business_type": lambda wh, _: reports.rating_by_business_type(wh),
    "reviews_by_business_type": lambda wh, _: reports.reviews_by_business_type(wh),
    "rating_by_weekend_opening": lambda wh, _: reports.rating_by_weekend_opening(wh),
    "yearly_reviews": lambda wh, s: reports.yearly_reviews(wh, s.state),
    "elite_rating_by_state": lambda wh, _: reports.elite_rating_by_state(wh),
    "elite_reviews_by_state": lambda wh, _: reports.elite_reviews_by_state(wh),
    "business_review_summary": lambda wh, _: reports.state_review_summary(wh),
    "state_category_cube": lambda wh, _: reports.state_category_cube(wh),
}


def refresh_dashboard(wh: Warehouse, root: str, selection: Selection, parallel_reports: int = 4) -> DataFrame:
    """Run every report, replace its stored rows under ``root`` and return control totals.

    Reports run as concurrent Spark jobs. The summary view is pointed at its new rows, and a
    temporary view of its name, which would hide it, is dropped. The
    result has a row per report and column: its rows, filled values and, for numbers, their sum."""

    def run(name: str) -> DataFrame:
        return replace_table(REPORTS[name](wh, selection), root, name)

    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        stored = dict(zip(REPORTS, pool.map(run, REPORTS)))
    stored["business_review_summary"].sparkSession.catalog.dropTempView(reports.SUMMARY_VIEW)
    name_table(stored["business_review_summary"], reports.SUMMARY_VIEW)
    totals = [
        column_totals(df).select(F.lit(name).alias("report"), "column_name", F.col("row_count").alias("result_rows"), "filled", "total")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, totals)
