"""The day-by-day session table equals the batch rollup, and replays and resumes change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicklens.operators.actions import normalize_actions
from clicklens.operators.sessions import merge_session_partials, session_day_partials, session_rollup
from clicklens.plans.incremental import merge_day, merge_session_rollup_by_date, read_session_table
from clicklens.sources.tables import read_actions
from tests.conftest import data_root, spark_rows


def test_partials_merge_to_rollup(spark):
    typed = normalize_actions(read_actions(spark, os.path.join(data_root(), "odd")))
    merged = merge_session_partials(session_day_partials(typed)).select(*session_rollup(typed).columns)
    assert spark_rows(merged) == spark_rows(session_rollup(typed))


def test_merge_by_date_matches_batch_and_is_idempotent(spark, tmp_path):
    raw = read_actions(spark, os.path.join(data_root(), "sf0.001"))
    typed = normalize_actions(raw)
    expected = spark_rows(session_rollup(typed.where(F.col("date").isNotNull())))
    out = str(tmp_path)
    first = merge_session_rollup_by_date(spark, raw, out)
    assert spark_rows(first) == expected
    # A day merged again leaves the table as it is.
    day = typed.where("date is not null").select(F.min("date")).first()[0]
    path = os.path.join(out, "session_rollup_by_date")
    before = spark_rows(read_session_table(spark, path))
    merge_day(spark, raw, day, path)
    assert spark_rows(read_session_table(spark, path)) == before
    again = merge_session_rollup_by_date(spark, raw, out)
    assert spark_rows(again) == expected


def test_resume_after_stop(spark, tmp_path):
    raw = read_actions(spark, os.path.join(data_root(), "sf0.001"))
    typed = normalize_actions(raw)
    days = sorted(r[0] for r in typed.where("date is not null").select("date").distinct().collect())
    path = os.path.join(str(tmp_path), "session_rollup_by_date")
    for day in days[:3]:
        merge_day(spark, raw, day, path)
    # Replay the third day, as a run stopped after its write would on restart.
    merge_day(spark, raw, days[2], path)
    resumed = merge_session_rollup_by_date(spark, raw, str(tmp_path))
    assert spark_rows(resumed) == spark_rows(session_rollup(typed.where(F.col("date").isNotNull())))
