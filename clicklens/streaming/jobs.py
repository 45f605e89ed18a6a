"""Streaming jobs over the action log: session rollups, category boards and bucket statistics.

Each job reads the action table as a stream, keeps its aggregation state in
Spark (no watermark, so a late row always updates its session or group and
none is dropped), and writes every micro-batch to a table through an
idempotent changelog. Run with ``available_now`` (the default) a job
processes everything present and stops, which is also how it resumes after
a stop: the checkpoint carries offsets and state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.times import hour_of
from clicklens.functions.buckets import in_bucket
from clicklens.operators.actions import date_range_condition, normalize_actions
from clicklens.operators.categories import category_scorecard, top_categories
from clicklens.operators.sessions import PARTIAL_COLUMNS, dedupe_users, session_day_partials, session_rollup
from clicklens.operators.stats import STEP_COUNT_COLUMNS, VISIT_COUNT_COLUMNS, bucket_ratios
from clicklens.plans.cohort import task_filter_literals
from clicklens.plans.tasks import TaskParams
from clicklens.schemas import STEP_LENGTH_BUCKETS, USER_ATTRIBUTE_COLUMNS, VISIT_LENGTH_BUCKETS
from clicklens.session import path_exists
from clicklens.streaming.changelog import Changelog, read_action_stream, state_location


def _run(
    spark: SparkSession,
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
):
    """Start ``stream`` in update mode with ``handle`` per micro-batch; wait when draining."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _changelog_job(
    spark: SparkSession,
    source: str,
    output_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
    max_files_per_trigger: int | None,
    after_batch: Callable[[Changelog, DataFrame, int], None] | None = None,
    record: Callable[[DataFrame], DataFrame] = lambda updates: updates,
) -> Changelog:
    """Run the stream and log ``record`` of each micro-batch's updates."""
    stream = build(read_action_stream(spark, source, max_files_per_trigger))
    log = Changelog(spark, os.path.join(output_dir, name, "changes"), keys, record(stream).schema)

    def handle(updates: DataFrame, batch_id: int) -> None:
        updates = record(updates)
        updates.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if after_batch is not None:
                # Deltas first: they read the changelog as it was before this batch.
                after_batch(log, updates, batch_id)
            log.write(updates, batch_id)
        finally:
            updates.unpersist()

    _run(spark, stream, handle, state_location(spark, output_dir, name))
    return log


def stream_session_rollup(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-session summaries kept current as rows arrive; returns the table once the stream is drained."""
    log = _changelog_job(
        spark,
        source,
        output_dir,
        "stream_session_rollup",
        lambda s: session_rollup(normalize_actions(s)),
        ["session_id"],
        max_files_per_trigger,
    )
    return log.latest()


def stream_session_partials(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-session, per-stored-day summaries kept current as rows arrive.

    Any date range's sessions are the merge of its days, so batch reports can
    form their sessions from this table instead of the log
    (``day_partials`` of :func:`clicklens.plans.cohort.build_task_cohorts`).
    """
    log = _changelog_job(
        spark,
        source,
        output_dir,
        "stream_session_partials",
        lambda s: session_day_partials(normalize_actions(s)),
        ["session_id", "date"],
        max_files_per_trigger,
    )
    return log.latest().select("session_id", "date", *PARTIAL_COLUMNS)


def stream_category_scorecard(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running click, order and pay counts per category."""
    log = _changelog_job(
        spark,
        source,
        output_dir,
        "stream_category_scorecard",
        lambda s: category_scorecard(normalize_actions(s)),
        ["category_id"],
        max_files_per_trigger,
    )
    return log.latest()


def stream_hourly_category_clicks(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clicks per category in each event-time hour; late rows update the hour they belong to."""

    def build(raw: DataFrame) -> DataFrame:
        typed = normalize_actions(raw).where(
            F.col("click_category_id").isNotNull() & F.col("action_time").isNotNull()
        )
        return typed.groupBy(hour_of("action_time").alias("hour_start"), F.col("click_category_id").alias("category_id")).agg(
            F.count(F.lit(1)).alias("click_count")
        )

    log = _changelog_job(
        spark, source, output_dir, "stream_hourly_category_clicks", build, ["hour_start", "category_id"], max_files_per_trigger
    )
    return log.latest()


def stream_top_categories(
    spark: SparkSession, source: str, output_dir: str, k: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A live top-``k`` category board, rewritten after every micro-batch; returns the final board."""
    board_path = os.path.join(output_dir, "stream_top_categories", "board")

    def write_board(log: Changelog, updates: DataFrame, batch_id: int) -> None:
        current = log.latest(before=batch_id).join(updates.select("category_id"), "category_id", "left_anti")
        board = top_categories(current.unionByName(updates), k)
        board.write.mode("overwrite").parquet(board_path)

    _changelog_job(
        spark,
        source,
        output_dir,
        "stream_top_categories",
        lambda s: category_scorecard(normalize_actions(s)),
        ["category_id"],
        max_files_per_trigger,
        after_batch=write_board,
    )
    return spark.read.parquet(board_path).select("rank", "category_id", "click_count", "order_count", "pay_count")


# ---------------------------------------------------------------- per-session contributions


def _bucket_items() -> Column:
    """The buckets that a session falls in, as an array of (measure, bucket), with a ``count`` entry."""
    items = [F.struct(F.lit("count").alias("measure"), F.lit("").alias("bucket"))]
    for measure, buckets in (("visit_length", VISIT_LENGTH_BUCKETS), ("step_length", STEP_LENGTH_BUCKETS)):
        for label, low, high in buckets:
            item = F.struct(F.lit(measure).alias("measure"), F.lit(label).alias("bucket"))
            items.append(F.when(in_bucket(F.col(measure), low, high), item))
    return F.array_compact(F.array(*items))


def _write_deltas(deltas_path: str) -> Callable[[Changelog, DataFrame, int], None]:
    """Per batch: +1 for each updated session's new buckets, -1 for those it was last counted in.

    The logged buckets are what is retracted, so a session leaves exactly
    what it added, whatever has changed in other tables since.
    """

    def write(log: Changelog, updates: DataFrame, batch_id: int) -> None:
        new = updates.select(F.inline("items")).withColumn("delta", F.lit(1))
        old = log.latest(before=batch_id, only=updates).select(F.inline("items")).withColumn("delta", F.lit(-1))
        delta = new.unionByName(old).groupBy("measure", "bucket").agg(F.sum("delta").cast("bigint").alias("delta"))
        delta.write.mode("overwrite").parquet(os.path.join(deltas_path, f"batch_id={batch_id}"))

    return write


def _summed_deltas(spark: SparkSession, deltas_path: str) -> DataFrame:
    if not path_exists(spark, deltas_path):
        return spark.createDataFrame([], "measure string, bucket string, total bigint")
    return (
        spark.read.schema("measure string, bucket string, delta bigint, batch_id long")
        .parquet(deltas_path)
        .groupBy("measure", "bucket")
        .agg(F.sum("delta").cast("bigint").alias("total"))
    )


def stream_session_length_histogram(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sessions per duration and step bucket, each session counted once with its latest values."""
    deltas = os.path.join(output_dir, "stream_session_length_histogram", "deltas")
    _changelog_job(
        spark,
        source,
        output_dir,
        "stream_session_length_histogram",
        lambda s: session_rollup(normalize_actions(s)),
        ["session_id"],
        max_files_per_trigger,
        after_batch=_write_deltas(deltas),
        record=lambda sessions: sessions.select("session_id", _bucket_items().alias("items")),
    )
    totals = _summed_deltas(spark, deltas)
    labels = [("visit_length", label) for label, _, _ in VISIT_LENGTH_BUCKETS] + [
        ("step_length", label) for label, _, _ in STEP_LENGTH_BUCKETS
    ]
    all_buckets = spark.createDataFrame(labels, "measure string, bucket string")
    # Fifteen labels on the left, so the join is bounded.
    return all_buckets.join(F.broadcast(totals), ["measure", "bucket"], "left").select(
        "measure", "bucket", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("session_count")
    )


def stream_task_session_aggr_stat(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    task: TaskParams,
    output_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One request's cohort size and bucket shares, kept current as its actions stream in.

    A session contributes with its latest values only: when an update adds a
    keyword that brings it into the cohort it starts counting, and when its
    duration grows it moves bucket, its earlier contribution retracted.
    """
    dim = dedupe_users(users).select("user_id", *USER_ATTRIBUTE_COLUMNS)
    cohort_filter = task_filter_literals(task)
    name = f"stream_task_session_aggr_stat_{task.task_id}"
    deltas = os.path.join(output_dir, name, "deltas")

    def cohort_items(sessions: DataFrame) -> DataFrame:
        """Every updated session, with no buckets if it isn't in the cohort."""
        known = F.col("registered") & (F.col("user_id") != 0) & cohort_filter
        with_users = sessions.join(dim.withColumn("registered", F.lit(True)), "user_id", "left")
        items = F.when(F.coalesce(known, F.lit(False)), _bucket_items()).otherwise(F.array())
        return with_users.select("session_id", items.alias("items"))

    def build(raw: DataFrame) -> DataFrame:
        in_range = raw.where(date_range_condition(F.col("date"), task.start_date, task.end_date))
        return session_rollup(normalize_actions(in_range))

    _changelog_job(
        spark, source, output_dir, name, build, ["session_id"], max_files_per_trigger,
        after_batch=_write_deltas(deltas), record=cohort_items,
    )
    totals = {(r["measure"], r["bucket"]): r["total"] for r in _summed_deltas(spark, deltas).collect()}
    counts = {"session_count": totals.get(("count", ""), 0)}
    for (label, _, _), col in zip(VISIT_LENGTH_BUCKETS, VISIT_COUNT_COLUMNS):
        counts[col] = totals.get(("visit_length", label), 0)
    for (label, _, _), col in zip(STEP_LENGTH_BUCKETS, STEP_COUNT_COLUMNS):
        counts[col] = totals.get(("step_length", label), 0)
    row = spark.createDataFrame([(task.task_id, *counts.values())], ["task_id", *counts.keys()])
    return bucket_ratios(row, keys=["task_id"])
