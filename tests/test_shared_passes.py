"""Requests that share a pass over the log: sessions are not copied for each request that overlaps them."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from clicklens.operators.actions import normalize_actions
from clicklens.operators.sampling import stratified_session_sample
from clicklens.operators.sessions import session_day_partials
from clicklens.plans.cohort import build_task_cohorts, sessions_by_task_ids
from clicklens.plans.tasks import TaskParams
from clicklens.plans.visits import task_area_top_product
from clicklens.schemas import ACTION_SCHEMA, USER_SCHEMA
from tests.test_plans import plan

TASKS = [TaskParams(task_id=1), TaskParams(task_id=2, start_date=date(2026, 3, 2)), TaskParams(task_id=3, end_date=date(2026, 3, 2))]


@pytest.fixture(scope="module")
def raw(spark):
    # Made up for the test: session "a" lasts over two days, "b" one day.
    rows = [(day, user, session, 1, f"{day} 10:00:00", None, 5, product, None, None, None, None)
            for day, user, session, product in [("2026-03-02", 0, "a", 7), ("2026-03-03", 4, "a", 8), ("2026-03-02", 4, "b", 7)]]
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_one_row_for_all_requests_that_see_the_same_days(raw):
    rows = sessions_by_task_ids(session_day_partials(normalize_actions(raw)), TASKS).collect()
    assert sorted((r.session_id, tuple(sorted(r.task_ids)), r.user_id, r.step_length, r.visit_length) for r in rows) == [
        ("a", (1, 2), 4, 2, 86400), ("a", (3,), 0, 1, 0), ("b", (1, 2, 3), 4, 1, 0)]


def test_clicks_are_counted_before_they_meet_requests(spark, raw):
    users = spark.createDataFrame([(4, "u", "n", 30, "nurse", "Rome", "male")], USER_SCHEMA)
    top = task_area_top_product(build_task_cohorts(spark, raw, users, TASKS))
    assert re.search(r"Keys \[3\]: \[session_id#\d+, date#\d+, ", plan(top))
    assert sorted((r.task_id, r.product_id, r.click_count) for r in top.collect()) == [(1, 7, 2), (1, 8, 1), (2, 7, 2), (2, 8, 1), (3, 7, 1)]


def test_only_hours_with_a_quota_are_ranked(spark):
    starts = [(str(i), datetime(2026, 3, 2, 10, i)) for i in range(6)]
    sessions = spark.createDataFrame(starts, "session_id string, start_time timestamp_ntz")
    quotas = spark.createDataFrame([(date(2026, 3, 2), 10, 2), (date(2026, 3, 2), 11, 0)], "day date, hour int, quota bigint")
    drawn = stratified_session_sample(sessions, quotas, n=3)
    steps = plan(drawn)
    assert steps.index("Window") < steps.index("BroadcastHashJoin")  # the inputs of a step stand below it
    assert drawn.count() == 2
