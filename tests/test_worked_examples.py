"""Hand-worked results of the whole-log jobs on nine rows that hold each kind of defect once."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from clicklens import jobs
from clicklens.schemas import ACTION_SCHEMA, USER_SCHEMA
from tests.conftest import norm, spark_rows

D2, D3 = date(2026, 3, 2), date(2026, 3, 3)
CLICK = ("2026-03-02", 1, "a", 2, "2026-03-02 9:00:02", None, 5, 50, None, None, None, None)
# Made-up log for the test: a click logged twice, a late row, an unfinished list, a row
# without readable time, and one without day, user and session.
LOG = [
    ("2026-03-02", 1, "a", 1, "2026-03-02 9:00:00", "tent", None, None, None, None, None, None),
    CLICK,
    CLICK,
    ("2026-03-02", 1, "a", 3, "2026-03-02 9:01:40", None, None, None, "5,6", "50,60", None, None),
    ("2026-03-03", 9, "b", 1, "2026-03-02 23:59:00", "tent", None, None, None, None, None, None),
    ("2026-03-03", 9, "b", 1, "2026-03-03 0:01:00", None, None, None, None, None, "5,", "50"),
    ("2026-03-03", 0, "c", 1, "noon", "", 0, 0, None, None, None, None),
    (None, None, None, 1, "2026-03-03 10:00:00", "Tent", None, None, None, None, None, None),
    ("2026-03-03", 2, "d", 1, "2026-03-03 10:30:00", None, 6, 60, None, None, None, None),
]
# Made-up users for the test: one loaded twice, one without a city; user 9 is not registered.
ROME = (1, "u1", "n1", 30, "clerk", "Rome", "male")
USERS = [ROME, ROME, (2, "u2", "n2", 40, "clerk", None, "female")]

EXPECTED = {
    "late_actions": [("b", 9, D3, datetime(2026, 3, 2, 23, 59), 1)],
    "action_quality_report": [
        ("2026-03-02", 4, 0, 0, 0, 0, 0, 0, 1),
        ("2026-03-03", 4, 0, 1, 0, 1, 1, 1, 0),
        (None, 1, 1, 0, 1, 0, 0, 0, 0),
    ],
    "dedupe_actions": [LOG[0], *LOG[2:]],
    "ingest_user_info": USERS[1:],
    "hourly_activity_profile": [
        (0, "pay", 1), (9, "click", 2), (9, "order", 1), (9, "search", 1), (10, "click", 1), (10, "search", 1), (23, "search", 1),
    ],
    "hourly_session_starts": [(D2, 9, 1), (D2, 23, 1), (D3, 10, 1)],
    "orphan_sessions": [("b", 9, datetime(2026, 3, 2, 23, 59), 2, "unknown_user"), ("c", 0, None, 1, "no_user")],
    "user_session_summary": [
        (1, 1, 4, 100, datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 9, 1, 40), True),
        (2, 1, 1, 0, datetime(2026, 3, 3, 10, 30), datetime(2026, 3, 3, 10, 30), True),
        (9, 1, 2, 120, datetime(2026, 3, 2, 23, 59), datetime(2026, 3, 3, 0, 1), False),
    ],
    "heavy_users": [(1, 1, 4, 1, 4 / 9), (2, 9, 2, 1, 2 / 9), (3, 2, 1, 1, 1 / 9)],
    "category_daily_scorecard": [(D2, 5, 2, 1, 0), (D2, 6, 0, 1, 0), (D3, 0, 1, 0, 0), (D3, 5, 0, 0, 1), (D3, 6, 1, 0, 0)],
    "category_conversion_funnel": [(0, 1, 0, 0, 0.0, None), (5, 2, 1, 1, 0.5, 1.0), (6, 1, 1, 0, 1.0, 0.0)],
    "category_session_reach": [(0, 1, 0, 0, 0), (5, 1, 1, 1, 2), (6, 1, 1, 0, 2)],
    "product_scorecard": [(0, 1, 0, 0), (50, 2, 1, 1), (60, 1, 1, 0)],
    "top_products_per_category": [(0, 1, 0, 1), (5, 1, 50, 2), (6, 1, 60, 1)],
    "top_sessions_all_categories": [(0, 1, "c", 1), (5, 1, "a", 2), (6, 1, "d", 1)],
    "top_categories_per_day": [(D2, 1, 5, 2, 1, 0), (D2, 2, 6, 0, 1, 0), (D3, 1, 0, 1, 0, 0), (D3, 2, 6, 1, 0, 0), (D3, 3, 5, 0, 0, 1)],
    "top_categories_by_city": [("Rome", 1, 5, 2, 1, 0), ("Rome", 2, 6, 0, 1, 0), (None, 1, 6, 1, 0, 0)],
    "top_search_keywords": [(1, "tent", 2, 2), (2, "Tent", 0, 1)],
    "keyword_click_categories": [("tent", 1, 5, 1)],
}


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked")
    spark.createDataFrame(LOG, ACTION_SCHEMA).write.parquet(str(folder / "user_visit_action.parquet"))
    spark.createDataFrame(USERS, USER_SCHEMA).write.parquet(str(folder / "user_info.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_worked_example(spark, base_dir, name, tmp_path):
    job = getattr(jobs, name)
    stores = {"output_dir": str(tmp_path)} if "output_dir" in job.__code__.co_varnames else {}
    assert spark_rows(job(spark, base_dir, **stores)) == sorted((norm(row) for row in EXPECTED[name]), key=repr)


def test_shares_by_city_and_day(spark, base_dir):
    shares = ["session_count", "visit_length_1m_3m_ratio", "step_length_1_3_ratio", "step_length_4_6_ratio"]
    by_city = {r[0]: tuple(r)[1:] for r in jobs.session_stats_by_city(spark, base_dir).select("city", *shares).collect()}
    assert by_city == {"Rome": (1, 1.0, 0.0, 1.0), None: (1, 0.0, 1.0, 0.0)}
    daily = jobs.daily_session_stats(spark, base_dir)
    by_day = {r[0]: tuple(r)[1:] for r in daily.select(daily.columns[0], *shares).collect() if r[0]}
    assert by_day == {D2: (2, 1.0, 0.5, 0.5), D3: (1, 0.0, 1.0, 0.0)}
