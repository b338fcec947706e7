"""Runnable jobs: one function per query, taking a SparkSession and the folder holding
the raw inputs (``businesses``, ``checkins``, ``reviewers``, ``elite_years`` and
``reviews``, one Parquet file or folder each) and returning a DataFrame.

Jobs that store results write under the cluster's shared folder (see
:mod:`starhouse.plans.storage`). Parameterised reports take the parameter as a keyword
argument; the defaults are the dashboard's example values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.keys import surrogate_key_value
from starhouse.operators import dimensions as dims
from starhouse.operators import integrity, quality
from starhouse.operators.facts import fact_tendency as build_fact
from starhouse.operators.sinks import conform_types, load_record, replace_table
from starhouse.plans import insights, load, nearby, opening, reach, reports
from starhouse.plans.dashboard import Selection, refresh_dashboard
from starhouse.plans.report_functions import call_totals, create_report_functions
from starhouse.plans.storage import job_dir
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.files import RawInputs, load_sources, read_parquet, source_path
from starhouse.sources.schemas import CATEGORY_PARENTS

# The example values of the reports that take one.
DEFAULT_STATE = "PA"
DEFAULT_BUSINESS_NAME = "Quickbite Burgers"
DEFAULT_CATEGORY = "Pizza"


def _sources(spark: SparkSession, source_dir: str) -> RawInputs:
    return load_sources(spark, source_dir)


def _wh(spark: SparkSession, source_dir: str, **options) -> Warehouse:
    return Warehouse.from_sources(_sources(spark, source_dir), **options)


# Dimensions, bridge and fact


def dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).business


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).category


def dim_category_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir, trim_labels=True).category


def bridge_business_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).business_category


def bridge_business_category_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir, trim_labels=True).business_category


def dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).service


def dim_accessibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).accessibility


def dim_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).restaurant


def dim_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_checkin(_sources(spark, source_dir).checkins)


def dim_elite(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).elite


def dim_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).review


def fact_tendency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).tendency


def fact_tendency_unweighted(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return build_fact(wh.business, wh.ratings, wh.elite, wh.business_category, weighted=False)


# Integrity, quality and storage


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.audit_primary_keys(_wh(spark, source_dir).tables())


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.audit_foreign_keys(_wh(spark, source_dir).tables())


def review_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected review rows, written to a quarantine table and read back."""
    src = _sources(spark, source_dir)
    rejected = quality.review_rejections(src.reviews, src.elite_years)
    return replace_table(rejected, job_dir(spark, "quarantine", source_dir), "review_rejections")


def business_attribute_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.business_attribute_profile(_sources(spark, source_dir).businesses)


def approx_elite_count(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.approx_elite_count(wh.business, wh.ratings, wh.elite)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh under the shared folder; returns the nine committed row counts."""
    return _load(spark, source_dir).row_counts


def _load(spark: SparkSession, source_dir: str) -> load.LoadResult:
    sources = _sources(spark, source_dir)
    return load.load_warehouse(sources, job_dir(spark, "warehouse", source_dir), source_state=sources.state())


def _stored_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The newest warehouse stored from these sources; loads it if there is none yet or if the
    source files have changed since."""
    root = job_dir(spark, "warehouse", source_dir)
    record = load_record(spark, root)
    if record is None or record.brought != [_sources(spark, source_dir).state()]:
        return _load(spark, source_dir).warehouse
    return load.read_warehouse(spark, root)


def declare_warehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the 17 declared keys of the stored warehouse and store the lookup tables
    clustered on their keys."""
    return load.declare_warehouse_keys(_stored_warehouse(spark, source_dir), job_dir(spark, "warehouse", source_dir))


def warehouse_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the stored warehouse in the column types of a relational target."""
    return load.export_warehouse(_stored_warehouse(spark, source_dir), job_dir(spark, "export", source_dir))


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    state: str = "AZ",
    category: str = "Food",
    business_name: str = "Metro Mart",
) -> DataFrame:
    """Run all dashboard reports on the stored warehouse, keep their rows and return control totals."""
    wh = _stored_warehouse(spark, source_dir)
    load.name_warehouse(wh)
    return refresh_dashboard(wh, job_dir(spark, "dashboard", source_dir), Selection(state, category, business_name))


def report_functions(
    spark: SparkSession,
    source_dir: str,
    states: tuple[str, ...] = ("AZ", "PA", "ZZ"),
    business_names: tuple[str, ...] = ("Metro Mart", "Quickbite Burgers"),
    categories: tuple[str, ...] = ("Food", "Pizza"),
) -> DataFrame:
    """Make the parameterised reports callable from SQL on the stored warehouse and return control totals of some calls."""
    create_report_functions(_stored_warehouse(spark, source_dir))
    by_state = ("state_business_count", "state_avg_review_count", "state_elite_members", "yearly_reviews")
    calls = [(report, state, state) for report in by_state for state in states]
    calls += [("monthly_rating", name, name) for name in business_names]
    calls += [("category_rating_points", label, surrogate_key_value(label, dims.CATEGORY_NS)) for label in categories]
    return call_totals(spark, calls)


def clustered_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store bridge, review and fact clustered on their keys; returns the stored review table."""
    stored = load.store_clustered(_wh(spark, source_dir), job_dir(spark, "clustered", source_dir))
    return stored["review"]


def sink_table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a ``business_summary`` table with five business columns; returns it read back."""
    rows = _wh(spark, source_dir).business.select("business_id", "name", "state", "stars", "review_count")
    return replace_table(rows, job_dir(spark, "tables", source_dir), "business_summary")


def sink_conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_types(_wh(spark, source_dir).business)


# Sources


def source_checkin_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sources(spark, source_dir).checkins.select("business_id", "date")


def source_reviewer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sources(spark, source_dir).reviewers.select("user_id", "average_stars", "useful")


def source_elite_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sources(spark, source_dir).elite_years.select("user_id", "year")


def source_review_table(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _sources(spark, source_dir).reviews
    return r.select("review_id", "user_id", "business_id", "stars", "useful", "text", F.to_date("date").alias("date"))


# Reports


def card_acceptance_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.card_acceptance_by_rating(_wh(spark, source_dir))


def rating_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_category(_wh(spark, source_dir))


def category_rating_points(spark: SparkSession, source_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Points of the category labelled ``category``; its id is computed from the label."""
    wh = _wh(spark, source_dir)
    return reports.category_rating_points(wh, surrogate_key_value(category, dims.CATEGORY_NS))


def category_rating_points_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_rating_points_all(_wh(spark, source_dir))


def rating_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_state(_wh(spark, source_dir))


def state_business_count(spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return reports.state_business_count(_wh(spark, source_dir), state)


def state_avg_review_count(spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return reports.state_avg_review_count(_wh(spark, source_dir), state)


def state_elite_members(spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return reports.state_elite_members(_wh(spark, source_dir), state)


def state_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_drilldown(_wh(spark, source_dir))


def monthly_rating(spark: SparkSession, source_dir: str, business_name: str = DEFAULT_BUSINESS_NAME) -> DataFrame:
    return reports.monthly_rating(_wh(spark, source_dir), business_name)


def monthly_rating_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_rating_all(_wh(spark, source_dir))


def rating_by_wheelchair_access(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_wheelchair_access(_wh(spark, source_dir))


def rating_by_service_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_service_count(_wh(spark, source_dir))


def rating_by_wifi(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_wifi(_wh(spark, source_dir))


def reviews_by_wifi(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reviews_by_wifi(_wh(spark, source_dir))


def rating_by_business_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_business_type(_wh(spark, source_dir))


def reviews_by_business_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reviews_by_business_type(_wh(spark, source_dir))


def rating_by_weekend_opening(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_weekend_opening(_wh(spark, source_dir))


def yearly_reviews(spark: SparkSession, source_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return reports.yearly_reviews(_wh(spark, source_dir), state)


def yearly_reviews_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_reviews_by_state(_wh(spark, source_dir))


def elite_rating_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.elite_rating_by_state(_wh(spark, source_dir))


def elite_reviews_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.elite_reviews_by_state(_wh(spark, source_dir))


def business_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.business_review_summary(_wh(spark, source_dir))


def state_category_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_category_cube(_wh(spark, source_dir))


def elite_year_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.elite_year_activity(_wh(spark, source_dir))


def category_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_by_state(_wh(spark, source_dir, trim_labels=True))


def checkin_review_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return reports.checkin_review_ratio(src.checkins, Warehouse.from_sources(src))


def checkin_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return reports.checkin_activity(src.checkins, src.businesses)


# Analyses


def review_response_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return insights.review_response_lag(src.checkins, Warehouse.from_sources(src).review)


def review_word_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.review_word_ratings(_wh(spark, source_dir).review)


def business_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return insights.business_ranking(src.businesses, Warehouse.from_sources(src))


def business_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.business_rating_trend(_wh(spark, source_dir))


def business_rating_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.business_rating_shift(_wh(spark, source_dir))


def rating_by_category_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of the category groups that the table ``category_parents`` leads to."""
    src = _sources(spark, source_dir)
    parents = read_parquet(spark, source_path(source_dir, "category_parents"), CATEGORY_PARENTS)
    folder = job_dir(spark, "category_groups", source_dir)
    return insights.rating_by_category_group(src.businesses, parents, Warehouse.from_sources(src), folder)


def elite_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different elite authors of every state and label, from the stored authors of each business."""
    src, folder = _sources(spark, source_dir), job_dir(spark, "elite_reach", source_dir)
    wh = Warehouse.from_sources(src)
    return reach.elite_reach(src.businesses, wh, reach.store_elite_authors(wh, folder))


def open_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return opening.open_businesses(_wh(spark, source_dir).business)


def nearby_competitors(spark: SparkSession, source_dir: str, radius_km: float = 100) -> DataFrame:
    return nearby.nearby_competitors(_sources(spark, source_dir).businesses, job_dir(spark, "nearby", source_dir), radius_km)


# Streaming


def _stream_input(spark: SparkSession, source_dir: str) -> tuple[str, str | None]:
    """Folder and file filter under which the review stream finds its files: the table's own
    folder, or the one around it where the table is a single file."""
    table = f"{source_dir.rstrip('/')}/reviews.parquet"
    files = spark.read.parquet(table).inputFiles()
    if any(name.endswith("/reviews.parquet") for name in files):
        return source_dir.rstrip("/"), "reviews.parquet"
    return table, None


def stream_review_load(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the review files as a stream into the review table; returns the table.
    Progress and the table live in ``work_dir`` (default: a stable folder per input), so
    calling it again resumes where it stopped."""
    from starhouse.streaming import ReviewTableSink, read_review_table, run_review_stream
    from starhouse.streaming.reviews import STATE_LAYOUT

    root = work_dir or job_dir(spark, f"stream_review_load-v{STATE_LAYOUT}", source_dir)
    folder, glob = _stream_input(spark, source_dir)
    src = _sources(spark, source_dir)
    sink = ReviewTableSink(f"{root}/table")
    run_review_stream(spark, folder, src.elite_years, sink, f"{root}/checkpoint", path_glob=glob)
    return read_review_table(spark, f"{root}/table")


def stream_monthly_rating(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the review files as a stream into monthly ratings; returns the ratings.
    Progress and results live in ``work_dir`` (default: a stable folder per input)."""
    from starhouse.streaming import MonthlyRatingSink, read_monthly_rating, run_review_stream
    from starhouse.streaming.reviews import STATE_LAYOUT

    root = work_dir or job_dir(spark, f"stream_monthly_rating-v{STATE_LAYOUT}", source_dir)
    folder, glob = _stream_input(spark, source_dir)
    src = _sources(spark, source_dir)
    sink = MonthlyRatingSink(f"{root}/state")
    run_review_stream(spark, folder, src.elite_years, sink, f"{root}/checkpoint", path_glob=glob)
    return read_monthly_rating(spark, f"{root}/state", src.businesses)
