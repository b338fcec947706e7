"""Stored warehouse: exported columns, refreshed reports, tables by name and loads from JSON."""

import pytest

from starhouse.__main__ import main
from starhouse.functions.keys import surrogate_key_value
from starhouse.operators.dimensions import CATEGORY_NS
from starhouse.operators.quality import column_totals
from starhouse.operators.sinks import name_table, replace_table
from starhouse.plans import load, reports
from starhouse.plans.dashboard import REPORTS, Selection, refresh_dashboard
from starhouse.sources.files import Sources, parse_json
from starhouse.sources.schemas import BUSINESSES, CHECKINS
from tests.conftest import normalise
from tests.fixture import golden_sources


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return load.load_warehouse(golden_sources(spark), str(tmp_path_factory.mktemp("warehouse"))).warehouse


def test_refresh_reports_every_column_with_the_given_selection(spark, stored, scratch):
    load.name_warehouse(stored)
    got = {(r.report, r.column_name): tuple(r)[2:] for r in refresh_dashboard(stored, scratch, Selection("AZ", "Food", "Alpha")).collect()}
    assert len(got) == 51
    assert {report for report, _ in got} == set(REPORTS)
    expected = reports.category_rating_points(stored, surrogate_key_value("Food", CATEGORY_NS)).collect()
    assert got["category_rating_points", "rating"] == (len(expected), len(expected), sum(r.rating for r in expected))
    assert got["rating_by_state", "state"][2] is None
    assert spark.table("tendency").count() == 4
    assert spark.table(reports.SUMMARY_VIEW).count() == 3
    reports.business_review_summary(stored.__class__.from_sources(golden_sources(spark)))  # its temporary view hides the stored one
    refresh_dashboard(stored, scratch, Selection("AZ", "Food", "Alpha"))
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and t.name.lower() == reports.SUMMARY_VIEW.lower()]


def test_unknown_selection_is_no_error(stored, scratch):
    got = refresh_dashboard(stored, scratch, Selection("??", "none", "nobody"))
    assert {r.result_rows for r in got.where("report = 'monthly_rating'").collect()} == {0}


def test_export_twice_gives_the_same_columns(stored, scratch):
    first, second = (sorted(map(tuple, load.export_warehouse(stored, scratch).collect()), key=str) for _ in range(2))
    assert first == second and len(first) == 65
    assert ("business", "stars", "NUMBER(19, 4)", 4, 4, 14.5) in first
    assert ("service", "service_id", "NUMBER(19)", 4, 4, None) in first
    assert ("service", "OutdoorSeating", "NUMBER(1)", 4, 4, 1.0) in first


def test_totals_of_very_large_numbers(spark):
    total = column_totals(spark.createDataFrame([(2**62,), (2**62,), (2**62,), (None,)], "id bigint")).first()
    assert tuple(total) == ("id", 4, 3, float(3 * 2**62))


def test_named_table_shows_only_the_last_rows(spark, scratch):
    for n in (5, 3, 2):
        name_table(replace_table(spark.range(n), scratch, "numbers"), "numbers_by_name")
        assert spark.table("numbers_by_name").count() == n


def test_load_from_json_equals_load_from_tables(spark, stored, scratch):
    given = golden_sources(spark)
    given.businesses.write.json(f"{scratch}/b.json")
    given.checkins.write.json(f"{scratch}/c.json")
    parsed = Sources(
        parse_json(spark, f"{scratch}/b.json", BUSINESSES, f"{scratch}/b"),
        parse_json(spark, f"{scratch}/c.json", CHECKINS, f"{scratch}/c"),
        given.reviewers,
        given.elite_years,
        given.reviews,
    )
    loaded = load.load_warehouse(parsed, f"{scratch}/warehouse").warehouse
    for name, table in stored.tables().items():
        assert normalise(loaded[name].collect()) == normalise(table.collect()), name
    assert load.business_profile(loaded).count() == 4


def test_report_of_a_stored_warehouse_from_the_command_line(spark, scratch):
    load.load_warehouse(golden_sources(spark), f"{scratch}/warehouse")
    arguments = ["--warehouse", f"{scratch}/warehouse", "--state", "NV", "--output", f"{scratch}/out"]
    assert main(["report", "state_business_count", *arguments]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1,)]
    assert main(["report", "no_such_report", *arguments]) == 2
