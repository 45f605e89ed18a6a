"""Streaming jobs end equal to their batch versions, across micro-batches and restarts."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicklens import jobs
from clicklens.operators.actions import normalize_actions
from clicklens.operators.categories import category_scorecard, top_categories
from clicklens.operators.sessions import session_day_partials, session_rollup
from clicklens.operators.stats import session_length_histogram
from clicklens.plans.cohort import build_task_cohorts
from clicklens.plans.report import report_frames, task_session_aggr_stat
from clicklens.plans.tasks import TaskParams
from clicklens.schemas import ACTION_SCHEMA, USER_SCHEMA
from clicklens.sources.tables import read_actions, read_users
from clicklens.streaming import changelog
from clicklens.streaming import jobs as streams
from tests.conftest import data_root, spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def parts(tmp_path_factory, odd_dir):
    """The dirty action table cut, in arrival order, into files that arrive one per micro-batch."""
    table = pq.read_table(os.path.join(odd_dir, "user_visit_action.parquet"))
    folder = tmp_path_factory.mktemp("parts")
    step = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _source(tmp_path, files):
    src = tmp_path / "incoming"
    src.mkdir(exist_ok=True)
    for f in files:
        (src / f.name).write_bytes(f.read_bytes())
    return str(src)


@pytest.fixture(scope="module")
def typed(spark, odd_dir):
    return normalize_actions(read_actions(spark, odd_dir))


def test_session_rollup_stream_with_restart(spark, parts, typed, tmp_path):
    out = str(tmp_path / "out")
    src = _source(tmp_path, parts[:2])
    streams.stream_session_rollup(spark, src, out, max_files_per_trigger=1)
    _source(tmp_path, parts[2:])
    final = streams.stream_session_rollup(spark, src, out, max_files_per_trigger=1)
    assert spark_rows(final) == spark_rows(session_rollup(typed))


def test_session_partials_stream_feeds_the_report(spark, parts, typed, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog.Changelog.__init__, "__defaults__", (2,))  # fold the log after every second batch
    out, runs = str(tmp_path / "out"), []
    _source(tmp_path, parts[2:])  # the late end of the log first
    src = str(tmp_path / "incoming")
    streams.stream_session_partials(spark, src, out, max_files_per_trigger=1)
    _source(tmp_path, parts[:2])
    partials = streams.stream_session_partials(spark, src, out, max_files_per_trigger=1)
    assert os.listdir(os.path.join(out, "stream_session_partials", "changes_folded"))
    expected = session_day_partials(typed)
    assert spark_rows(partials) == spark_rows(expected.select(partials.columns))
    task = TaskParams(task_id=7, start_date=date(2026, 3, 5), end_date=date(2026, 3, 25), sex="male")
    for day_partials in (None, partials):
        tc = build_task_cohorts(spark, read_actions(spark, odd_dir), read_users(spark, odd_dir), [task], day_partials)
        frames = report_frames(spark, tc).as_dict()
        runs.append({name: spark_rows(frame) for name, frame in frames.items()})
    assert runs[0] == runs[1]


def test_catalog_table_as_stream(spark, parts, typed, tmp_path):
    spark.sql("create database streamed")
    spark.read.parquet(*map(str, parts)).write.saveAsTable("streamed.user_visit_action")
    final = jobs.stream_category_scorecard(spark, "catalog:streamed", str(tmp_path))
    assert spark_rows(final) == spark_rows(category_scorecard(typed))


def test_user_who_changes_between_batches(spark, tmp_path):
    # Made up for the test: one session in two files, whose user leaves the cohort in between.
    task = TaskParams(task_id=1, sex="male")
    src = tmp_path / "in"
    for second, sex in ((1, "male"), (2, "female")):
        row = ("2026-03-02", 7, "a", 1, f"2026-03-02 1:00:0{second}", None, 3, 3, None, None, None, None)
        spark.createDataFrame([row], ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(str(src))
        users = spark.createDataFrame([(7, "u", "U", 30, "clerk", "Rome", sex)], USER_SCHEMA)
        stats = streams.stream_task_session_aggr_stat(spark, str(src), users, task, str(tmp_path / "out")).first()
        assert stats.session_count == (sex == "male")


def test_category_scorecard_stream(spark, parts, typed, tmp_path):
    final = streams.stream_category_scorecard(spark, _source(tmp_path, parts), str(tmp_path / "out"), max_files_per_trigger=1)
    assert spark_rows(final) == spark_rows(category_scorecard(typed))


def test_hourly_category_clicks_stream(spark, parts, typed, tmp_path):
    final = streams.stream_hourly_category_clicks(spark, _source(tmp_path, parts), str(tmp_path / "out"), max_files_per_trigger=1)
    expected = (
        typed.where("click_category_id is not null and action_time is not null")
        .groupBy(F.date_trunc("hour", "action_time").cast("timestamp_ntz").alias("hour_start"), F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    assert spark_rows(final) == spark_rows(expected)


def test_top_categories_stream(spark, parts, typed, tmp_path):
    final = streams.stream_top_categories(spark, _source(tmp_path, parts), str(tmp_path / "out"), max_files_per_trigger=1)
    assert spark_rows(final) == spark_rows(top_categories(category_scorecard(typed), 10))


def test_session_length_histogram_stream(spark, parts, typed, tmp_path):
    final = streams.stream_session_length_histogram(spark, _source(tmp_path, parts), str(tmp_path / "out"), max_files_per_trigger=1)
    assert spark_rows(final) == spark_rows(session_length_histogram(session_rollup(typed)))


def test_task_session_aggr_stat_stream(spark, parts, odd_dir, tmp_path):
    task = TaskParams(task_id=7, start_date=date(2026, 3, 5), end_date=date(2026, 3, 25), start_age=12, end_age=50, sex="male")
    users = read_users(spark, odd_dir)
    final = streams.stream_task_session_aggr_stat(
        spark, _source(tmp_path, parts), users, task, str(tmp_path / "out"), max_files_per_trigger=1
    )
    batch = task_session_aggr_stat(spark, build_task_cohorts(spark, read_actions(spark, odd_dir), users, [task]))
    assert spark_rows(final) == spark_rows(batch)


def test_state_follows_the_output(spark, parts, typed, tmp_path):
    src = _source(tmp_path, parts)
    first = streams.stream_category_scorecard(spark, src, str(tmp_path / "one"))
    second = streams.stream_category_scorecard(spark, src, str(tmp_path / "two"))
    assert spark_rows(first) == spark_rows(second) == spark_rows(category_scorecard(typed))
