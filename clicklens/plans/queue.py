"""The queue of analysis requests: serve those that wait, and record how each ended.

Outcomes are appended to a ``request_outcomes`` table as soon as a request
ends, so a run that is stopped loses none of them and the next run goes on with
the rest. The full request table with these outcomes is stored as
``session_task``.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.cohort import MAX_TASKS_PER_PASS
from clicklens.plans.tasks import TaskParams, load_session_tasks
from clicklens.session import path_exists
from clicklens.sinks.parquet import write_table

WAITING = "created"
OUTCOME_SCHEMA = "task_id bigint, task_status string, start_time string, finish_time string"

#: Runs one report for some requests and stores its result tables.
Report = Callable[[Sequence[TaskParams]], object]

log = logging.getLogger(__name__)


def _clock() -> str:
    return datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def _serve(report: Report, tasks: Sequence[TaskParams]) -> list[tuple[int, str, str, str]]:
    """Outcome of each request. They share one pass over the log; if that breaks off, each runs alone."""
    start = _clock()
    try:
        report(tasks)
        return [(t.task_id, "finished", start, _clock()) for t in tasks]
    except Exception:  # whatever a report raises is the outcome of its request, not of the queue
        if len(tasks) == 1:
            log.exception("request %s failed", tasks[0].task_id)
            return [(tasks[0].task_id, "failed", start, _clock())]
    log.warning("a pass over %d requests broke off; they run one by one", len(tasks))
    return [outcome for t in tasks for outcome in _serve(report, [t])]


def process_request_queue(
    spark: SparkSession, raw_tasks: DataFrame, output_dir: str, reports: Mapping[str, Report]
) -> DataFrame:
    """Serve every waiting request whose type is in ``reports``; return the request table as it stands afterwards.

    A waiting request ends as ``finished`` if its report ran, also over an
    empty cohort, and as ``failed`` if its parameters are unusable or its report
    breaks off, which stops no other request. Requests of other types go on
    waiting. A request that an earlier run below ``output_dir`` ended is not
    served again.

    The request table is a small operational table, one row per request made;
    only the parameters of waiting requests come to the driver.
    """
    ended = os.path.join(output_dir, "request_outcomes")

    def outcomes() -> DataFrame:
        if not path_exists(spark, ended):
            return spark.createDataFrame([], OUTCOME_SCHEMA)
        return spark.read.schema(OUTCOME_SCHEMA).parquet(ended)

    def record(rows: list[tuple[int, str, str, str]]) -> None:
        spark.createDataFrame(rows, OUTCOME_SCHEMA).coalesce(1).write.mode("append").parquet(ended)

    waiting = raw_tasks.where((F.col("task_status") == WAITING) & F.col("task_type").isin(list(reports)))
    waiting = load_session_tasks(waiting.join(outcomes(), "task_id", "left_anti")).orderBy("task_id")
    tasks = [TaskParams.from_row(r) for r in waiting.collect()]
    unusable = [(t.task_id, "failed", _clock(), _clock()) for t in tasks if not t.valid]
    if unusable:
        record(unusable)
    for kind, report in reports.items():
        chosen = [t for t in tasks if t.valid and t.task_type == kind]
        for i in range(0, len(chosen), MAX_TASKS_PER_PASS):
            record(_serve(report, chosen[i : i + MAX_TASKS_PER_PASS]))

    done = outcomes().select("task_id", *[F.col(c).alias(f"new_{c}") for c in ("task_status", "start_time", "finish_time")])
    served = (F.col("task_status") == WAITING) & F.col("new_task_status").isNotNull()
    updated = raw_tasks.join(done, "task_id", "left").select(*[
        F.when(served, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if f"new_{c}" in done.columns else F.col(c)
        for c in raw_tasks.columns
    ])
    path = write_table(updated, output_dir, "session_task")
    return spark.read.schema(raw_tasks.schema).parquet(path)
