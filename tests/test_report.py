"""The five-table report end to end: writes, reruns, errors, and independence from data layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicklens import jobs
from clicklens.operators.actions import normalize_actions
from clicklens.operators.sessions import session_rollup
from clicklens.plans.cohort import build_task_cohorts
from clicklens.plans.report import RESULT_TABLES, report_frames
from clicklens.plans.tasks import get_task, load_session_tasks
from clicklens.sources.ingest import QUARANTINE_TABLE
from clicklens.sources.tables import read_actions, read_tasks, read_users
from tests.conftest import data_root, spark_rows


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def stored_counts(spark, out, task_id):
    return {
        t: spark.read.parquet(os.path.join(out, t)).where(F.col("task_id") == task_id).count() for t in RESULT_TABLES
    }


def test_report_writes_and_reruns_without_duplicates(spark, base, tmp_path):
    out = str(tmp_path)
    first = {r["table_name"]: r["row_count"] for r in jobs.session_report(spark, base, task_id=1028, output_dir=out).collect()}
    assert set(first) == set(RESULT_TABLES) and first["session_aggr_stat"] == 1
    assert first["top10_category"] > 0
    assert stored_counts(spark, out, 1028) == first
    again = {r["table_name"]: r["row_count"] for r in jobs.session_report(spark, base, task_id=1028, output_dir=out).collect()}
    assert again == first and stored_counts(spark, out, 1028) == first


def test_report_rejects_unknown_and_invalid_tasks(spark, base, tmp_path):
    out = str(tmp_path / "bad")
    with pytest.raises(KeyError):
        jobs.session_report(spark, base, task_id=99999, output_dir=out)
    with pytest.raises(ValueError):
        jobs.session_report(spark, base, task_id=1036, output_dir=out)
    assert not os.path.exists(out)


def test_all_tasks_report(spark, base, tmp_path):
    out = str(tmp_path)
    result = jobs.session_report_all_tasks(spark, base, output_dir=out)
    typed = load_session_tasks(read_tasks(spark, base))
    runnable = {r[0] for r in typed.where("task_type = 'session_analysis' and valid").select("task_id").collect()}
    invalid = {r[0] for r in typed.where("task_type = 'session_analysis' and not valid").select("task_id").collect()}
    rows = result.collect()
    assert {r["task_id"] for r in rows} == runnable and len(rows) == 5 * len(runnable)
    assert all(r["row_count"] == 1 for r in rows if r["table_name"] == "session_aggr_stat")
    rejected = {r[0] for r in spark.read.parquet(os.path.join(out, "rejected_tasks")).collect()}
    assert rejected == invalid
    # Each request's rows equal those of its own run.
    for task_id in (1028, 1031):
        mine = {r["table_name"]: r["row_count"] for r in rows if r["task_id"] == task_id}
        assert stored_counts(spark, out, task_id) == mine


def test_results_do_not_depend_on_layout(spark, base):
    raw = read_actions(spark, base)
    shuffled = raw.repartition(7, "page_id")
    assert spark_rows(session_rollup(normalize_actions(raw))) == spark_rows(session_rollup(normalize_actions(shuffled)))
    task = get_task(load_session_tasks(read_tasks(spark, base)), 1028)
    users = read_users(spark, base)
    a = report_frames(spark, build_task_cohorts(spark, raw, users, [task]), n=1000)
    b = report_frames(spark, build_task_cohorts(spark, shuffled, users.repartition(3), [task]), n=1000)
    for name in RESULT_TABLES:
        assert spark_rows(getattr(a, name)) == spark_rows(getattr(b, name)), name
    assert a.session_random_extract.count() > 0


def test_sample_meets_quotas(spark, base):
    from clicklens.plans.report import task_sample_quota, task_stratified_sample

    task = get_task(load_session_tasks(read_tasks(spark, base)), 1027)
    tc = build_task_cohorts(spark, read_actions(spark, base), read_users(spark, base), [task])
    quotas = {(r["day"], r["hour"]): r["quota"] for r in task_sample_quota(tc, 1000).collect()}
    drawn = task_stratified_sample(tc, 1000).groupBy("day", "hour").count().collect()
    got = {(r["day"], r["hour"]): r["count"] for r in drawn}
    assert {k: v for k, v in quotas.items() if v > 0} == got
    assert sum(quotas.values()) <= 1000


def test_ingest_actions(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    out = str(tmp_path)
    stored = jobs.ingest_user_visit_action(spark, base, output_dir=out).count()
    raw = read_actions(spark, base)
    assert stored == raw.where("session_id is not null").count()
    folders = os.listdir(os.path.join(out, "user_visit_action"))
    assert any(f.startswith("date=") for f in folders)
    quarantine = spark.read.parquet(os.path.join(out, QUARANTINE_TABLE))
    assert quarantine.count() == raw.where("session_id is null").count()
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"null session_id"}
    again = jobs.ingest_user_visit_action(spark, base, output_dir=out)
    assert again.count() == stored
