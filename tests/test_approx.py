"""Estimates stay inside their error bounds against exact brute-force counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicklens import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_sessions_per_category(spark, base):
    est = {r[0]: r[1] for r in jobs.approx_sessions_per_category(spark, base).collect()}
    actions = jobs.normalize_actions(spark, base)
    exact = {
        r[0]: r[1]
        for r in actions.where("session_id is not null and click_category_id is not null")
        .groupBy("click_category_id")
        .agg(F.count_distinct("session_id"))
        .collect()
    }
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert est[key] == n if n <= 100 else abs(est[key] - n) <= 0.05 * n


def test_daily_active_users(spark, base):
    est = {r[0]: r[1] for r in jobs.approx_daily_active_users(spark, base).collect()}
    actions = jobs.normalize_actions(spark, base)
    exact = {
        r[0]: r[1]
        for r in actions.where("date is not null and user_id is not null and user_id <> 0")
        .groupBy("date")
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert est[key] == n if n <= 100 else abs(est[key] - n) <= 0.05 * n


def test_visit_length_quantiles(spark, base):
    got = {r["day"]: r for r in jobs.approx_visit_length_quantiles(spark, base).collect()}
    sessions = jobs.session_rollup(spark, base).where("visit_length is not null")
    by_day: dict = {}
    for r in sessions.select(F.to_date("start_time").alias("day"), "visit_length").collect():
        by_day.setdefault(r["day"], []).append(r["visit_length"])
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        n = len(values)
        assert got[day]["sessions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_top_keywords(spark, base):
    k = 20
    got = {r[0]: r[1] for r in jobs.approx_top_keywords(spark, base, k).collect()}
    raw = jobs.scan_actions_date_range(spark, base)
    counts = {
        r[0]: r[1]
        for r in raw.where("search_keyword is not null and search_keyword <> ''").groupBy("search_keyword").count().collect()
    }
    total = sum(counts.values())
    assert len(got) == min(k, len(counts))
    for kw, c in got.items():
        assert abs(c - counts[kw]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
    for kw, c in counts.items():
        if c > kth + 0.002 * total:
            assert kw in got
