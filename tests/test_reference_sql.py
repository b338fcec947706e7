"""Each job agrees with its reference SQL run by DuckDB over the same raw tables."""

import pytest

from starhouse.operators import warehouse_sql as W
from starhouse.plans import insight_sql as I
from starhouse.plans import jobs
from starhouse.plans import place_sql as P
from starhouse.plans import report_sql as R
from tests.conftest import data_dir, duck, normalise

PAIRS = {
    "dim_business": (jobs.dim_business, W.DIM_BUSINESS),
    "dim_category": (jobs.dim_category, W.DIM_CATEGORY),
    "bridge_business_category": (jobs.bridge_business_category, W.BRIDGE_BUSINESS_CATEGORY),
    "dim_category_trimmed": (jobs.dim_category_trimmed, W.DIM_CATEGORY_TRIMMED),
    "bridge_business_category_trimmed": (jobs.bridge_business_category_trimmed, W.BRIDGE_BUSINESS_CATEGORY_TRIMMED),
    "dim_service": (jobs.dim_service, W.DIM_SERVICE),
    "dim_accessibility": (jobs.dim_accessibility, W.DIM_ACCESSIBILITY),
    "dim_restaurant": (jobs.dim_restaurant, W.DIM_RESTAURANT),
    "dim_elite": (jobs.dim_elite, W.DIM_ELITE),
    "dim_review": (jobs.dim_review, W.DIM_REVIEW),
    "fact_tendency": (jobs.fact_tendency, W.FACT_TENDENCY),
    "fact_tendency_unweighted": (jobs.fact_tendency_unweighted, W.FACT_TENDENCY_UNWEIGHTED),
    "audit_primary_keys": (jobs.audit_primary_keys, W.AUDIT_PRIMARY_KEYS),
    "audit_foreign_keys": (jobs.audit_foreign_keys, W.AUDIT_FOREIGN_KEYS),
    "review_rejections": (jobs.review_rejections, W.REVIEW_REJECTIONS),
    "business_attribute_profile": (jobs.business_attribute_profile, W.BUSINESS_ATTRIBUTE_PROFILE),
    "warehouse_load": (jobs.warehouse_load, W.WAREHOUSE_LOAD),
    "declare_warehouse_keys": (jobs.declare_warehouse_keys, W.DECLARE_WAREHOUSE_KEYS),
    "clustered_lookup": (jobs.clustered_lookup, W.CLUSTERED_LOOKUP),
    "source_checkin_json": (jobs.source_checkin_json, W.SOURCE_CHECKIN_JSON),
    "source_reviewer_table": (jobs.source_reviewer_table, W.SOURCE_REVIEWER_TABLE),
    "source_elite_table": (jobs.source_elite_table, W.SOURCE_ELITE_TABLE),
    "source_review_table": (jobs.source_review_table, W.SOURCE_REVIEW_TABLE),
    "sink_table_overwrite": (jobs.sink_table_overwrite, W.SINK_TABLE_OVERWRITE),
    "sink_conform_types": (jobs.sink_conform_types, W.SINK_CONFORM_TYPES),
    "card_acceptance_by_rating": (jobs.card_acceptance_by_rating, R.CARD_ACCEPTANCE_BY_RATING),
    "rating_by_category": (jobs.rating_by_category, R.RATING_BY_CATEGORY),
    "category_rating_points": (jobs.category_rating_points, R.CATEGORY_RATING_POINTS),
    "category_rating_points_all": (jobs.category_rating_points_all, R.CATEGORY_RATING_POINTS_ALL),
    "rating_by_state": (jobs.rating_by_state, R.RATING_BY_STATE),
    "state_business_count": (jobs.state_business_count, R.STATE_BUSINESS_COUNT),
    "state_avg_review_count": (jobs.state_avg_review_count, R.STATE_AVG_REVIEW_COUNT),
    "state_elite_members": (jobs.state_elite_members, R.STATE_ELITE_MEMBERS),
    "state_drilldown": (jobs.state_drilldown, R.STATE_DRILLDOWN),
    "monthly_rating": (jobs.monthly_rating, R.MONTHLY_RATING),
    "monthly_rating_all": (jobs.monthly_rating_all, R.MONTHLY_RATING_ALL),
    "rating_by_wheelchair_access": (jobs.rating_by_wheelchair_access, R.RATING_BY_WHEELCHAIR_ACCESS),
    "rating_by_service_count": (jobs.rating_by_service_count, R.RATING_BY_SERVICE_COUNT),
    "rating_by_wifi": (jobs.rating_by_wifi, R.RATING_BY_WIFI),
    "reviews_by_wifi": (jobs.reviews_by_wifi, R.REVIEWS_BY_WIFI),
    "rating_by_business_type": (jobs.rating_by_business_type, R.RATING_BY_BUSINESS_TYPE),
    "reviews_by_business_type": (jobs.reviews_by_business_type, R.REVIEWS_BY_BUSINESS_TYPE),
    "rating_by_weekend_opening": (jobs.rating_by_weekend_opening, R.RATING_BY_WEEKEND_OPENING),
    "yearly_reviews": (jobs.yearly_reviews, R.YEARLY_REVIEWS),
    "yearly_reviews_by_state": (jobs.yearly_reviews_by_state, R.YEARLY_REVIEWS_BY_STATE),
    "elite_rating_by_state": (jobs.elite_rating_by_state, R.ELITE_RATING_BY_STATE),
    "elite_reviews_by_state": (jobs.elite_reviews_by_state, R.ELITE_REVIEWS_BY_STATE),
    "business_review_summary": (jobs.business_review_summary, R.BUSINESS_REVIEW_SUMMARY),
    "state_category_cube": (jobs.state_category_cube, R.STATE_CATEGORY_CUBE),
    "stream_review_load": (jobs.stream_review_load, W.DIM_REVIEW),
    "stream_monthly_rating": (jobs.stream_monthly_rating, R.MONTHLY_RATING_ALL),
    "checkin_activity": (jobs.checkin_activity, R.CHECKIN_ACTIVITY),
    "elite_year_activity": (jobs.elite_year_activity, R.ELITE_YEAR_ACTIVITY),
    "category_share_by_state": (jobs.category_share_by_state, R.CATEGORY_SHARE_BY_STATE),
    "checkin_review_ratio": (jobs.checkin_review_ratio, R.CHECKIN_REVIEW_RATIO),
    "review_response_lag": (jobs.review_response_lag, I.REVIEW_RESPONSE_LAG),
    "review_word_ratings": (jobs.review_word_ratings, I.REVIEW_WORD_RATINGS),
    "business_ranking": (jobs.business_ranking, I.BUSINESS_RANKING),
    "business_rating_trend": (jobs.business_rating_trend, I.BUSINESS_RATING_TREND),
    "business_rating_shift": (jobs.business_rating_shift, I.BUSINESS_RATING_SHIFT),
    "rating_by_category_group": (jobs.rating_by_category_group, I.RATING_BY_CATEGORY_GROUP),
    "elite_reach": (jobs.elite_reach, P.ELITE_REACH),
    "open_businesses": (jobs.open_businesses, P.OPEN_BUSINESSES),
    "nearby_competitors": (jobs.nearby_competitors, P.NEARBY_COMPETITORS),
}

# Reports whose row order is part of the result.
ORDERED = {
    "card_acceptance_by_rating",
    "rating_by_category",
    "category_rating_points",
    "rating_by_state",
    "monthly_rating",
    "rating_by_service_count",
    "yearly_reviews",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, name):
    source = data_dir(folder)
    job, sql = PAIRS[name]
    got = job(spark, source)
    expected = duck(source).execute(sql).fetchall()
    rows = got.collect()
    assert normalise(rows) == normalise(expected)
    if name in ORDERED:
        assert [tuple(r) for r in normalise_in_order(rows)] == [tuple(r) for r in normalise_in_order(expected)]


def normalise_in_order(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
