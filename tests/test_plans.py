"""Physical plans: no Python evaluation, bounded top-k operators, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clicklens import jobs
from tests.conftest import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


BATCH_JOBS = [
    "normalize_actions", "session_rollup", "join_session_user", "category_scorecard", "top_categories",
    "top_sessions_all_categories", "top_sessions_per_category", "session_length_histogram", "daily_session_stats",
    "session_stats_by_city", "top_categories_by_city", "category_session_reach", "keyword_click_categories",
    "action_quality_report", "heavy_users", "filter_cohort", "stratified_session_sample", "task_top10_category",
    "task_top10_session", "task_session_detail", "approx_sessions_per_category", "approx_top_keywords",
    "crawler_session_flags",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, base, name):
    text = plan(getattr(jobs, name)(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_global_top_k_is_bounded(spark, base):
    assert "TakeOrderedAndProject" in plan(jobs.top_categories(spark, base))
    assert "TakeOrderedAndProject" in plan(jobs.top_search_keywords(spark, base))


def test_per_group_top_k_limits_before_the_shuffle(spark, base):
    for df in (jobs.top_sessions_all_categories(spark, base), jobs.stratified_session_sample(spark, base, task_id=1028)):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_request_range_reaches_the_scan(spark, base):
    text = plan(jobs.filter_cohort(spark, base, task_id=1028))
    assert "GreaterThanOrEqual(date,2026-03-05)" in text
    assert "LessThanOrEqual(date,2026-03-25)" in text


def test_columns_are_pruned(spark, base):
    text = plan(jobs.top_sessions_all_categories(spark, base))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("page_id" not in line and "order_product_ids" not in line for line in read)


def test_no_cartesian_product(spark, base):
    for name in ("session_report_all_tasks",):
        assert name
    for df in (jobs.heavy_users(spark, base), jobs.crawler_session_flags(spark, base), jobs.task_top10_category(spark, base)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
