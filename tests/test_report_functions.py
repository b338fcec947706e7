"""Reports called from SQL give the rows of the reports themselves."""

import pytest

from starhouse.functions.keys import surrogate_key_value
from starhouse.operators.dimensions import CATEGORY_NS
from starhouse.plans import jobs, reports
from starhouse.plans.load import load_warehouse
from starhouse.plans.report_functions import REPORT_FUNCTIONS, call_report, create_report_functions
from starhouse.sources.files import load_sources
from tests.conftest import data_dir, normalise


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    wh = load_warehouse(load_sources(spark, data_dir("odd")), str(tmp_path_factory.mktemp("functions"))).warehouse
    create_report_functions(wh)
    return wh


@pytest.mark.parametrize("name", sorted(REPORT_FUNCTIONS))
def test_calls_equal_the_reports(spark, stored, name):
    values = {"monthly_rating": ["Metro Mart", "it's not there"], "category_rating_points": [surrogate_key_value(x, CATEGORY_NS) for x in ("Food", "none")]}
    for value in values.get(name, ["PA", "AZ", "' OR 1=1 --"]):
        expected, got = getattr(reports, name)(stored, value), call_report(spark, name, value)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert normalise(got.collect()) == normalise(expected.collect()), value


def test_calls_join_like_tables(spark, stored):
    both = spark.sql("SELECT a.year, a.reviews, b.reviews FROM yearly_reviews('PA') a JOIN yearly_reviews('FL') b ON a.year = b.year WHERE a.year > 2010")
    assert both.count() > 0


def test_totals_of_calls(spark):
    rows = jobs.report_functions(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 35 and len({(r.report, r.parameter, r.column_name) for r in rows}) == 35
