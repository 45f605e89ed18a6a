"""The request queue and the comparison of stored runs, on made-up requests."""

from __future__ import annotations

import pytest

from clicklens import jobs
from clicklens.plans import report_diff
from clicklens.plans.queue import process_request_queue
from clicklens.plans.tasks import TaskParams
from clicklens.schemas import ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA


def request(task_id: int, kind: str, status: str = "created", params: str | None = "{}") -> tuple:
    return (task_id, "t", "2026-03-05 00:00:00", None, None, kind, status, params)


def test_one_failing_request_stops_no_other(spark, tmp_path):
    served: list[int] = []

    def report(tasks):
        if any(t.task_id == 2 for t in tasks):
            raise RuntimeError("made up for the test")
        served.extend(t.task_id for t in tasks)

    rows = [request(1, "a"), request(2, "a"), request(3, "a"), request(4, "b"), request(5, "a", "running"), request(6, "c"),
            request(7, "a", params="not an object"), request(8, "a", "Created")]
    queue = spark.createDataFrame(rows, TASK_SCHEMA)
    for _ in range(2):  # the second run has nothing left to do
        got = {r.task_id: r for r in process_request_queue(spark, queue, str(tmp_path), {"a": report, "b": report}).collect()}
        assert {i: r.task_status for i, r in got.items()} == {
            1: "finished", 2: "failed", 3: "finished", 4: "finished", 5: "running", 6: "created", 7: "failed", 8: "Created"}
        assert all((r.finish_time is not None) == (i in (1, 2, 3, 4, 7)) for i, r in got.items())
    assert sorted(served) == [1, 3, 4]
    more = spark.createDataFrame([*rows, request(9, "b")], TASK_SCHEMA)
    assert process_request_queue(spark, more, str(tmp_path), {"b": report}).count() == 9
    assert sorted(served) == [1, 3, 4, 9]


@pytest.fixture
def log():
    def action(session, day, time, category, user=7):
        return (day, user, session, 1, f"2026-03-02 {time}", None, category, category, None, None, None, None)

    return [action("a", "2026-03-02", "1:00:00", 3), action("b", "2026-03-02", "2:00:00", 4), action("c", "2026-03-03", "3:00:00", 4)]


def test_late_rows_show_in_the_comparison(spark, log, tmp_path):
    users = spark.createDataFrame([(7, "u", "U", 30, "clerk", "Rome", "male")], USER_SCHEMA)
    raw, task, out = spark.createDataFrame(log, ACTION_SCHEMA), TaskParams(task_id=1), str(tmp_path)
    early = report_diff.store_report_run(spark, report_diff.without_late_rows(raw), users, task, out)
    whole = report_diff.store_report_run(spark, raw, users, task, out)
    got = {tuple(r)[:4] for r in report_diff.compare_report_runs(spark, early, whole, 1).collect()}
    # The late session is new everywhere; category 4 has one click more.
    assert got == {("session_aggr_stat", None, None, "changed"), ("session_random_extract", None, "c", "added"),
                   ("session_detail", None, "c", "added"), ("top10_category", 4, None, "changed"), ("top10_session", 4, "c", "added")}
    nobody = report_diff.store_report_run(spark, raw, users, TaskParams(task_id=1, sex="none"), out)
    assert report_diff.compare_report_runs(spark, whole, whole, 1).count() == 0  # still stored as it was
    gone = report_diff.compare_report_runs(spark, whole, nobody, 1)
    assert gone.where("change = 'removed' and new_values is null").count() == 3 + 3 + 2 + 3


def test_default_request_is_a_valid_one(spark, log, tmp_path):
    spark.createDataFrame(log, ACTION_SCHEMA).write.parquet(str(tmp_path / "user_visit_action.parquet"))
    spark.createDataFrame([(7, "u", "U", 30, "clerk", "Rome", "male")], USER_SCHEMA).write.parquet(str(tmp_path / "user_info.parquet"))
    rows = [request(1, "session_analysis"), request(2, "session_analysis", params="{} and more"), request(3, "page_conversion")]
    spark.createDataFrame(rows, TASK_SCHEMA).write.parquet(str(tmp_path / "session_task.parquet"))
    assert jobs.filter_cohort(spark, str(tmp_path)).count() == 3
