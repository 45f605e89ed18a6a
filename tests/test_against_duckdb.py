"""Every job with a DuckDB statement of its result gives the same rows, on clean and on dirty data."""

from __future__ import annotations

import os

import pytest

from clicklens import jobs
from clicklens.operators import duckdb_sql as W
from clicklens.plans import duckdb_sql as R
from tests.conftest import data_root, duck_connect, duck_rows, spark_rows

CASES = {
    "scan_actions_date_range": W.SCAN_ACTIONS_DATE_RANGE_SQL,
    "normalize_actions": W.NORMALIZE_ACTIONS_SQL,
    "explode_category_events": W.EXPLODE_CATEGORY_EVENTS_SQL,
    "dedupe_actions": W.DEDUPE_ACTIONS_SQL,
    "late_actions": W.LATE_ACTIONS_SQL,
    "action_quality_report": W.ACTION_QUALITY_REPORT_SQL,
    "hourly_activity_profile": W.HOURLY_ACTIVITY_PROFILE_SQL,
    "ingest_user_visit_action": W.INGEST_USER_VISIT_ACTION_SQL,
    "ingest_user_info": W.INGEST_USER_INFO_SQL,
    "session_rollup": W.SESSION_ROLLUP_SQL,
    "join_session_user": W.JOIN_SESSION_USER_SQL,
    "orphan_sessions": W.ORPHAN_SESSIONS_SQL,
    "user_session_summary": W.USER_SESSION_SUMMARY_SQL,
    "session_hash_sample": W.SESSION_HASH_SAMPLE_SQL,
    "hourly_session_starts": W.HOURLY_SESSION_STARTS_SQL,
    "session_length_histogram": W.SESSION_LENGTH_HISTOGRAM_SQL,
    "daily_session_stats": W.DAILY_SESSION_STATS_SQL,
    "session_stats_by_city": W.SESSION_STATS_BY_CITY_SQL,
    "heavy_users": W.HEAVY_USERS_SQL,
    "category_scorecard": W.CATEGORY_SCORECARD_SQL,
    "top_categories": W.TOP_CATEGORIES_SQL,
    "category_daily_scorecard": W.CATEGORY_DAILY_SCORECARD_SQL,
    "category_conversion_funnel": W.CATEGORY_CONVERSION_FUNNEL_SQL,
    "category_session_reach": W.CATEGORY_SESSION_REACH_SQL,
    "product_scorecard": W.PRODUCT_SCORECARD_SQL,
    "top_products_per_category": W.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "session_category_clicks": W.SESSION_CATEGORY_CLICKS_SQL,
    "top_sessions_per_category": W.TOP_SESSIONS_PER_CATEGORY_SQL,
    "top_sessions_all_categories": W.TOP_SESSIONS_ALL_CATEGORIES_SQL,
    "top_categories_per_day": W.TOP_CATEGORIES_PER_DAY_SQL,
    "top_categories_by_city": W.TOP_CATEGORIES_BY_CITY_SQL,
    "top_search_keywords": W.TOP_SEARCH_KEYWORDS_SQL,
    "keyword_click_categories": W.KEYWORD_CLICK_CATEGORIES_SQL,
    "search_conversion": W.SEARCH_CONVERSION_SQL,
    "user_retention": W.USER_RETENTION_SQL,
    "user_daily_features": W.USER_DAILY_FEATURES_SQL,
    "audience_cube": W.AUDIENCE_CUBE_SQL,
    "unpaid_orders": W.UNPAID_ORDERS_SQL,
    "infer_sessions": W.INFER_SESSIONS_SQL,
    "products_ordered_together": W.PRODUCTS_ORDERED_TOGETHER_SQL,
    "category_coclick_components": W.CATEGORY_COCLICK_COMPONENTS_SQL,
    "load_session_tasks": R.LOAD_SESSION_TASKS_SQL,
    "filter_cohort": R.FILTER_COHORT_SQL,
    "join_cohort_actions": R.JOIN_COHORT_ACTIONS_SQL,
    "sessions_per_hour": R.SESSIONS_PER_HOUR_SQL,
    "hourly_sample_quota": R.HOURLY_SAMPLE_QUOTA_SQL,
    "stratified_session_sample": R.STRATIFIED_SESSION_SAMPLE_SQL,
    "task_session_aggr_stat": R.TASK_SESSION_AGGR_STAT_SQL,
    "task_session_random_extract": R.TASK_SESSION_RANDOM_EXTRACT_SQL,
    "task_top10_category": R.TASK_TOP10_CATEGORY_SQL,
    "task_top10_session": R.TASK_TOP10_SESSION_SQL,
    "task_session_detail": R.TASK_SESSION_DETAIL_SQL,
    "task_page_conversion": R.TASK_PAGE_CONVERSION_SQL,
    "task_area_top_product": R.TASK_AREA_TOP_PRODUCT_SQL,
    "task_cohort_sizes": R.TASK_COHORT_SIZES_SQL,
    "session_day_partials": W.SESSION_DAY_PARTIALS_SQL,
    "distinct_categories": R.DISTINCT_CATEGORIES_SQL,
    "category_click_counts": R.CATEGORY_CLICK_COUNTS_SQL,
    "category_order_counts": R.CATEGORY_ORDER_COUNTS_SQL,
    "category_pay_counts": R.CATEGORY_PAY_COUNTS_SQL,
    "visit_length_histogram": R.VISIT_LENGTH_HISTOGRAM_SQL,
    "step_length_histogram": R.STEP_LENGTH_HISTOGRAM_SQL,
}

DATASETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    base = os.path.join(data_root(), request.param)
    return base, duck_connect(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, dataset, name, tmp_path):
    base, con = dataset
    func = getattr(jobs, name)
    kwargs = {"output_dir": str(tmp_path)} if "output_dir" in func.__code__.co_varnames else {}
    result = func(spark, base, **kwargs)
    cols, expected = duck_rows(con, CASES[name])
    assert result.columns == cols
    assert spark_rows(result) == expected
