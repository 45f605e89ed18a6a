"""Known answers on a hand-built log of five sessions, for every step of the report."""

from __future__ import annotations

from datetime import date

import pytest

from clicklens.operators.actions import normalize_actions
from clicklens.operators.sessions import join_session_user, session_rollup
from clicklens.plans.cohort import build_task_cohorts
from clicklens.plans.report import report_frames, task_stratified_sample
from clicklens.plans.tasks import TaskParams
from clicklens.schemas import ACTION_SCHEMA, USER_SCHEMA

# Made-up log for the test: (session, user, action_time, keyword, click, order, pay);
# the day is that of the time.
LOG = [
    ("s1", 1, "2024-01-01 5:00:00", "hotpot", None, None, None),
    ("s1", 1, "2024-01-01 5:00:01", "pot", None, None, None),
    ("s1", 1, "2024-01-01 5:00:02", None, 12, None, None),
    ("s1", 1, "2024-01-01 5:00:03", None, 1, None, None),
    ("s2", 2, "2024-01-01 5:30:00", None, 12, None, None),
    ("s2", 2, "2024-01-01 5:30:10", None, 12, None, None),
    ("s2", 2, "2024-01-01 5:30:30", None, None, "1,7", None),
    ("s3", 1, "2024-01-01 9:00:00", None, None, None, "7"),
    ("s4", 3, "2024-01-01 23:59:00", None, 5, None, None),
    ("s4", 3, "2024-01-02 0:00:01", None, None, "5", None),
    ("s5", 99, "2024-01-02 10:00:00", None, 12, None, None),
]

# Made-up users for the test.
USERS = [
    (1, "u1", "n1", 12, "p1", "city1", "male"),
    (2, "u2", "n2", 30, "p2", "city2", "female"),
    (3, "u3", "n3", 31, "p1", "city3", "male"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (t[:10], u, s, 1, t, kw, c, None if c is None else 100 + c, o, o, p, p)
        for s, u, t, kw, c, o, p in LOG
    ]
    return spark.createDataFrame(rows, ACTION_SCHEMA)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, USER_SCHEMA)


def cohort_of(spark, raw, users, **params):
    tc = build_task_cohorts(spark, raw, users, [TaskParams(task_id=1, **params)])
    return tc


def cohort_ids(spark, raw, users, **params):
    tc = cohort_of(spark, raw, users, **params)
    return sorted(r["session_id"] for r in tc.cohort.collect())


def test_sessions_and_user_join(raw, users):
    sessions = session_rollup(normalize_actions(raw))
    got = {r["session_id"]: (r["visit_length"], r["step_length"]) for r in sessions.collect()}
    assert got == {"s1": (3, 4), "s2": (30, 3), "s3": (0, 1), "s4": (61, 2), "s5": (0, 1)}
    joined = {r["session_id"] for r in join_session_user(sessions, users).collect()}
    assert joined == {"s1", "s2", "s3", "s4"}
    s1 = [r for r in sessions.collect() if r["session_id"] == "s1"][0]
    assert s1["search_keywords"] == ["hotpot", "pot"]
    assert s1["click_category_ids"] == [1, 12]


def test_report_without_filters(spark, raw, users):
    tc = cohort_of(spark, raw, users)
    frames = report_frames(spark, tc, n=100, k=10, seed="42")
    stat = frames.session_aggr_stat.collect()[0].asDict()
    assert stat["session_count"] == 4
    assert stat["visit_length_1s_3s_ratio"] == 0.25
    assert stat["visit_length_10s_30s_ratio"] == 0.25
    assert stat["visit_length_1m_3m_ratio"] == 0.25
    assert stat["step_length_1_3_ratio"] == 0.75
    assert stat["step_length_4_6_ratio"] == 0.25
    others = [k for k in stat if k.endswith("_ratio")] 
    assert sum(stat[k] for k in others) == pytest.approx(1.75)

    top = [
        (r["category_id"], r["click_count"], r["order_count"], r["pay_count"])
        for r in frames.top10_category.orderBy("click_count", "order_count", "pay_count", ascending=False).collect()
    ]
    assert top == [(12, 3, 0, 0), (1, 1, 1, 0), (5, 1, 1, 0), (7, 0, 1, 1)]

    sessions = sorted((r["category_id"], r["session_id"], r["click_count"]) for r in frames.top10_session.collect())
    assert sessions == [(1, "s1", 1), (5, "s4", 1), (12, "s1", 1), (12, "s2", 2)]

    # Sampled sessions (all four with n = 100) and top sessions: every action of s1..s4 once.
    assert frames.session_detail.count() == 10
    assert frames.session_random_extract.count() == 4


def test_detail_counts_each_action_once(spark, raw, users):
    tc = cohort_of(spark, raw, users)
    frames = report_frames(spark, tc, n=0, k=10, seed="42")
    # Only top sessions s1, s2 and s4: 4 + 3 + 2 actions, s1 listed in two categories.
    assert frames.session_detail.count() == 9


@pytest.mark.parametrize("n, expected", [(2, ["s2"]), (4, ["s1", "s2", "s3", "s4"]), (100, ["s1", "s2", "s3", "s4"])])
def test_stratified_sample(spark, raw, users, n, expected):
    tc = cohort_of(spark, raw, users)
    got = sorted(r["session_id"] for r in task_stratified_sample(tc, n=n, seed="42").collect())
    assert got == expected


@pytest.mark.parametrize(
    "params, expected",
    [
        ({"start_age": 12, "end_age": 30}, ["s1", "s2", "s3"]),
        ({"start_age": 12}, ["s1", "s2", "s3", "s4"]),
        ({"sex": "male"}, ["s1", "s3", "s4"]),
        ({"professionals": ("p1",)}, ["s1", "s3", "s4"]),
        ({"cities": ("city2",)}, ["s2"]),
        ({"keywords": ("pot",)}, ["s1"]),
        ({"keywords": ("Pot",)}, []),
        ({"category_ids": (1,)}, ["s1"]),
        ({"sex": "female", "start_age": 30, "end_age": 30}, ["s2"]),
    ],
)
def test_filters(spark, raw, users, params, expected):
    assert cohort_ids(spark, raw, users, **params) == expected


def test_end_date_cuts_session(spark, raw, users):
    tc = cohort_of(spark, raw, users, end_date=date(2024, 1, 1))
    got = {r["session_id"]: (r["visit_length"], r["step_length"]) for r in tc.cohort.collect()}
    assert got["s4"] == (0, 1)


def test_empty_cohort_gives_zero_row(spark, raw, users):
    tc = cohort_of(spark, raw, users, start_date=date(2030, 1, 1))
    frames = report_frames(spark, tc)
    stat = frames.session_aggr_stat.collect()
    assert len(stat) == 1 and stat[0]["session_count"] == 0
    assert all(v == 0.0 for k, v in stat[0].asDict().items() if k.endswith("_ratio"))
    assert frames.session_random_extract.count() == 0
    assert frames.top10_category.count() == 0
    assert frames.top10_session.count() == 0
    assert frames.session_detail.count() == 0


def test_null_attribute_fails_active_filter(spark, raw):
    users = raw.sparkSession.createDataFrame([(1, "u1", "n1", None, None, None, None)], USER_SCHEMA)
    assert cohort_ids(spark, raw, users, start_age=0, end_age=200) == []
    assert cohort_ids(spark, raw, users) == ["s1", "s3"]


def test_several_tasks_in_one_pass_match_single_runs(spark, raw, users):
    tasks = [
        TaskParams(task_id=1),
        TaskParams(task_id=2, sex="male"),
        TaskParams(task_id=3, end_date=date(2024, 1, 1), cities=("city3",)),
        TaskParams(task_id=4, start_date=date(2024, 1, 2)),
    ]
    together = build_task_cohorts(spark, raw, users, tasks)
    combined = sorted((r["task_id"], r["session_id"], r["step_length"]) for r in together.cohort.collect())
    single = []
    for t in tasks:
        one = build_task_cohorts(spark, raw, users, [t])
        single += [(r["task_id"], r["session_id"], r["step_length"]) for r in one.cohort.collect()]
    assert combined == sorted(single)
    assert (3, "s4", 1) in combined
