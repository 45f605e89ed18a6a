"""Stored tables keep every row when days arrive late, grow or are loaded twice, and results don't depend on the time zone."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicklens import jobs
from clicklens.functions.parsing import parse_action_time, parse_id_list
from clicklens.functions.times import hour_of, seconds_between, time_text
from clicklens.operators.actions import normalize_actions, scan_actions_date_range
from clicklens.operators.sessions import session_rollup
from clicklens.plans.incremental import merge_session_rollup_by_date
from clicklens.plans.tasks import load_session_tasks
from clicklens.schemas import ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA
from tests.conftest import spark_rows


def action(day: str, session: str | None, time: str, user: int = 7, category: int | None = 3) -> tuple:
    return (day, user, session, 1, time, None, category, category, None, None, None, None)


def test_late_day_and_new_rows_reach_the_session_table(spark, tmp_path):
    # Made up for the test: one session that crosses midnight, its second day first.
    second = [action("2026-03-03", "a", "2026-03-03 0:01:00")]
    first = [action("2026-03-02", "a", "2026-03-02 23:59:00")]
    more = [action("2026-03-03", "a", "2026-03-03 0:05:00", category=4)]
    for rows in (second, second + first, second + first + more, second + first + more):
        log = spark.createDataFrame(rows, ACTION_SCHEMA)
        got = merge_session_rollup_by_date(spark, log, str(tmp_path))
        assert spark_rows(got) == spark_rows(session_rollup(normalize_actions(log)))
    assert [(r.step_length, r.visit_length) for r in got.collect()] == [(3, 360)]


def test_corrected_and_withdrawn_rows_reach_the_session_table(spark, tmp_path):
    # Made up for the test: a row replaced by another, a value moved to the next column, and a day that leaves the log.
    kept, gone = action("2026-03-02", "a", "2026-03-02 1:00:00"), action("2026-03-03", "a", "2026-03-03 1:00:00")
    clicked = ("2026-03-02", 7, "b", 1, "2026-03-02 2:00:00", None, 3, None, None, None, None, None)
    moved = ("2026-03-02", 7, "b", 1, "2026-03-02 2:00:00", None, None, 3, None, None, None, None)
    other = action("2026-03-02", "c", "2026-03-02 3:00:00")
    for rows in ([kept, clicked, gone], [kept, moved, gone], [kept, other, gone], [kept, other], [other]):
        log = spark.createDataFrame(rows, ACTION_SCHEMA)
        got = merge_session_rollup_by_date(spark, log, str(tmp_path))
        assert spark_rows(got) == spark_rows(session_rollup(normalize_actions(log)))


def test_session_table_reads_only_changed_files(spark, tmp_path):
    # Made up for the test: a file, a second one for the same day and the next, a new version of the first, and its end.
    log, out = tmp_path / "log", str(tmp_path / "out")
    log.mkdir()

    def put(name: str, rows: list[tuple]) -> None:
        types = {"string": pa.string(), "bigint": pa.int64()}
        table = {f.name: pa.array(list(c), types[f.dataType.simpleString()]) for f, c in zip(ACTION_SCHEMA, zip(*rows, strict=True), strict=True)}
        pq.write_table(pa.table(table), log / name)

    def update() -> int:
        """Bring the table up to date; return how many files have been read so far, counting each version."""
        raw = spark.read.schema(ACTION_SCHEMA).parquet(str(log))
        got = merge_session_rollup_by_date(spark, raw, out)
        assert spark_rows(got) == spark_rows(session_rollup(normalize_actions(raw)))
        seen = spark.read.parquet(os.path.join(out, "session_rollup_by_date_files"))
        assert seen.count() == seen.distinct().count()
        return seen.select("file_path", "file_size", "file_modification_time").distinct().count()

    first = action("2026-03-02", "a", "2026-03-02 1:00:00")
    put("1.parquet", [first, action("2026-03-02", None, "2026-03-02 1:00:00")])
    assert [update(), update()] == [1, 1]
    put("2.parquet", [action("2026-03-02", "a", "2026-03-02 2:00:00"), action("2026-03-03", "a", "2026-03-03 0:10:00")])
    assert [update(), update()] == [2, 2]
    put("1.parquet", [first, action("2026-03-04", "b", "2026-03-04 1:00:00", category=8)])
    assert [update(), update()] == [3, 3]
    (log / "1.parquet").unlink()
    assert update() == 3


def test_second_file_of_a_day_keeps_the_first(spark, tmp_path):
    base, out = tmp_path / "in", str(tmp_path / "out")
    log = str(base / "user_visit_action.parquet")
    rows = [action("2026-03-02", "a", "2026-03-02 1:00:00"), action("2026-03-02", None, "2026-03-02 1:00:00")]
    spark.createDataFrame(rows, ACTION_SCHEMA).coalesce(1).write.parquet(log)
    assert jobs.ingest_user_visit_action(spark, str(base), out).count() == 1
    spark.createDataFrame([action("2026-03-02", "b", "2026-03-02 2:00:00")], ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    for _ in range(2):
        assert jobs.ingest_user_visit_action(spark, str(base), out).count() == 2


def test_new_version_of_a_file_replaces_all_its_rows(spark, tmp_path):
    # Made up for the test: a corrected date, an unreadable one, a row that gets its session id, and a version without rows.
    log, out = tmp_path / "in" / "user_visit_action.parquet", str(tmp_path / "out")
    log.mkdir(parents=True)
    late, right = action("2026-03-03", "a", "2026-03-02 1:00:00"), action("2026-03-02", "a", "2026-03-02 1:00:00")
    unread, lost = action("soon", "b", "2026-03-02 1:00:00"), action("2026-03-02", None, "2026-03-02 1:00:00")
    for rows in ([late, unread, lost], [right], [lost], [right, unread], []):
        columns = zip(*rows, strict=True) if rows else [[]] * len(ACTION_SCHEMA)
        types = {"string": pa.string(), "bigint": pa.int64()}
        table = {f.name: pa.array(list(c), types[f.dataType.simpleString()]) for f, c in zip(ACTION_SCHEMA, columns, strict=True)}
        pq.write_table(pa.table(table), log / "part 1.parquet")
        stored = jobs.ingest_user_visit_action(spark, str(tmp_path / "in"), out)
        assert spark_rows(stored) == spark_rows(normalize_actions(spark.createDataFrame([r for r in rows if r[2]], ACTION_SCHEMA)))
        kept = spark.read.schema(ACTION_SCHEMA).parquet(os.path.join(out, "user_visit_action_quarantine"))
        assert kept.count() == sum(r[2] is None for r in rows)


def test_rerun_with_an_empty_cohort_clears_the_results(spark, tmp_path):
    base, out = tmp_path / "in", str(tmp_path / "out")

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(base / f"{name}.parquet"))

    put("user_visit_action", [action("2026-03-02", "a", "2026-03-02 1:00:00")], ACTION_SCHEMA)
    put("user_info", [(7, "u", "U", 30, "clerk", "Rome", "male")], USER_SCHEMA)
    counts = []
    for sex in ("male", "female"):
        task = (1, "t", "2026-03-05 00:00:00", None, None, "session_analysis", "created", f'{{"sex": "{sex}"}}')
        put("session_task", [task], TASK_SCHEMA)
        written = {r.table_name: r.row_count for r in jobs.session_report(spark, str(base), task_id=1, output_dir=out).collect()}
        counts.append([written[t] for t in ("session_aggr_stat", "session_random_extract", "session_detail", "top10_category", "top10_session")])
        assert jobs.task_top10_category(spark, str(base), 1, output_dir=out).count() == written["top10_category"]
        assert spark.read.parquet(os.path.join(out, "top10_category")).count() == written["top10_category"]
    assert counts == [[1, 1, 1, 1, 1], [1, 0, 0, 0, 0]]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("select timestamp_ntz'2026-03-08 01:59:50' a, timestamp_ntz'2026-03-08 02:30:10' b")
        row = df.select(seconds_between("a", "b"), time_text("b"), hour_of("b").cast("string")).first()
        assert tuple(row) == (1820, "2026-03-08 02:30:10", "2026-03-08 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stray_text_is_refused(spark):
    df = spark.createDataFrame([("2026-03-02 1:00:00\n", "5\n")], "t string, ids string")
    assert tuple(df.select(parse_action_time("t"), parse_id_list("ids")).first())[0] is None
    params = ['{"sex": "male"}', "{'sex': 'male'}", '{"sex": "male"} trailing', "[1]", None]
    tasks = [(i, "t", "c", None, None, "session_analysis", "created", p) for i, p in enumerate(params)]
    got = load_session_tasks(spark.createDataFrame(tasks, TASK_SCHEMA)).orderBy("task_id").collect()
    assert [r.valid for r in got] == [True, True, False, False, False]


def test_text_dates_and_catalog_tables(spark, tmp_path):
    rows = [action("2026-03-02", "a", "2026-03-02 1:00:00"), action("2026-03-04", "b", "2026-03-04 1:00:00")]
    log = spark.createDataFrame(rows, ACTION_SCHEMA)
    assert scan_actions_date_range(log, "2026-03-03", "2026-03-04").count() == 1
    log.write.parquet(str(tmp_path / "user_visit_action.parquet"))
    log.createOrReplaceTempView("user_visit_action")
    assert spark_rows(jobs.session_rollup(spark, "catalog:")) == spark_rows(jobs.session_rollup(spark, str(tmp_path)))
    spark.catalog.dropTempView("user_visit_action")
