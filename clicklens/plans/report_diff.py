"""What changed in a request's report between two runs.

Every run that is to be compared keeps its five result tables in a folder of its
own, so that a later run leaves the earlier ones readable.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.parsing import parse_action_time, parse_log_date
from clicklens.plans.report import RESULT_SCHEMAS, run_session_report
from clicklens.plans.tasks import TaskParams

#: Columns that identify a stored row within its table; the other columns are its values.
KEYS = ("category_id", "session_id")


def without_late_rows(raw_actions: DataFrame) -> DataFrame:
    """The log as it stood before late rows arrived: without those stored on a later day than they happened."""
    late = parse_log_date("date") > F.to_date(parse_action_time("action_time"))
    return raw_actions.where(~F.coalesce(late, F.lit(False)))


def store_report_run(
    spark: SparkSession, raw_actions: DataFrame, users: DataFrame, task: TaskParams, output_dir: str
) -> str:
    """Run a request's report and keep its tables as a run of their own; returns the run's folder."""
    run = f"{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(output_dir, "report_runs", run)
    run_session_report(spark, raw_actions, users, [task], path)
    return path


def stored_entries(spark: SparkSession, run: str, task_id: int) -> DataFrame:
    """The stored rows of a request in one run: table_name, category_id, session_id and their values as text.

    All detail rows of a session are one entry, in the order of their text, so that copies
    count and order does not. Such an entry is as long as the session's part of the detail export.
    """
    parts = []
    for table, schema in RESULT_SCHEMAS.items():
        rows = spark.read.schema(schema).parquet(os.path.join(run, table)).where(F.col("task_id") == task_id)
        values = F.to_json(F.struct(*[c for c in rows.columns if c not in (*KEYS, "task_id")]), {"ignoreNullFields": "false"})
        keys = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in zip(KEYS, ("bigint", "string"), strict=True)]
        entries = rows.select(F.lit(table).alias("table_name"), *keys, values.alias("entry"))
        if table == "session_detail":
            entries = entries.groupBy("table_name", *KEYS).agg(F.array_join(F.sort_array(F.collect_list("entry")), "\n").alias("entry"))
        parts.append(entries)
    together = parts[0]
    for more in parts[1:]:
        together = together.unionByName(more)
    return together


def compare_report_runs(spark: SparkSession, earlier: str, later: str, task_id: int) -> DataFrame:
    """Entries of a request that two stored runs don't share, with their values in each run.

    ``change`` is ``added`` (in the later run alone), ``removed`` (in the
    earlier alone) or ``changed``; equal entries give no row.
    """
    runs = [stored_entries(spark, run, task_id).withColumn("run", F.lit(i)) for i, run in enumerate((earlier, later))]
    old, new = [F.max(F.when(F.col("run") == i, F.col("entry"))) for i in range(2)]
    both = runs[0].unionByName(runs[1]).groupBy("table_name", *KEYS).agg(old.alias("old_values"), new.alias("new_values"))
    change = F.when(F.col("old_values").isNull(), "added").when(F.col("new_values").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old_values").eqNullSafe(F.col("new_values"))).select(
        "table_name", *KEYS, change.alias("change"), "old_values", "new_values")
