"""The session report: five result tables for each analysis request, from one shared cohort.

For a batch of requests the report builds each request's cohort once and
derives from it:

* ``session_aggr_stat``: session count and the 15 rounded bucket shares;
* ``session_random_extract``: a stratified, seeded sample of sessions;
* ``top10_category``: the hottest categories of the cohort's actions;
* ``top10_session``: the most active sessions in each of those categories;
* ``session_detail``: every in-range action of a sampled or top session, once.

All five are keyed by ``task_id`` and computed for the whole batch together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.parsing import join_ids
from clicklens.functions.times import time_text
from clicklens.operators.categories import top_categories, top_sessions
from clicklens.operators.sampling import hourly_sample_quota, sessions_per_hour, stratified_session_sample
from clicklens.operators.stats import session_aggr_stat
from clicklens.plans.cohort import MAX_TASKS_PER_PASS, TaskCohorts, build_task_cohorts
from clicklens.plans.tasks import TaskParams
from clicklens.schemas import ID_LIST_COLUMNS, RATIO_COLUMNS
from clicklens.sinks.jdbc import append_jdbc
from clicklens.sinks.parquet import replace_task_rows

#: The stored result tables and their columns; all are partitioned by task_id.
RESULT_SCHEMAS = {
    "session_aggr_stat": "task_id bigint, session_count bigint, " + ", ".join(f"`{c}` double" for c in RATIO_COLUMNS),
    "session_random_extract": "task_id bigint, session_id string, start_time string, search_keywords string, click_category_ids string",
    "session_detail": "task_id bigint, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string, "
    "click_category_id bigint, click_product_id bigint, " + ", ".join(f"{c} string" for c in ID_LIST_COLUMNS),
    "top10_category": "task_id bigint, category_id bigint, click_count bigint, order_count bigint, pay_count bigint",
    "top10_session": "task_id bigint, category_id bigint, session_id string, click_count bigint",
}
RESULT_TABLES = list(RESULT_SCHEMAS)


def task_ids_frame(spark: SparkSession, tasks: Sequence[TaskParams]) -> DataFrame:
    return spark.createDataFrame([(t.task_id,) for t in tasks], "task_id bigint")


def task_session_aggr_stat(spark: SparkSession, tc: TaskCohorts) -> DataFrame:
    """One row per request: cohort size and bucket shares; an empty cohort gives zeros."""
    stats = session_aggr_stat(tc.cohort, keys=["task_id"])
    ids = task_ids_frame(spark, tc.tasks)
    # One row per request on the left: a bounded side that Spark broadcasts.
    joined = ids.join(stats, "task_id", "left")
    return joined.select(
        "task_id",
        F.coalesce(F.col("session_count"), F.lit(0)).cast("bigint").alias("session_count"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RATIO_COLUMNS],
    )


def task_sessions_per_hour(tc: TaskCohorts) -> DataFrame:
    """Cohort sessions by (task_id, day, hour) of their start."""
    return sessions_per_hour(tc.cohort, keys=["task_id"])


def task_sample_quota(tc: TaskCohorts, n: int = 100) -> DataFrame:
    """Per (task_id, day, hour): session count and the number of sessions to draw."""
    return hourly_sample_quota(task_sessions_per_hour(tc), n, keys=["task_id"])


def task_stratified_sample(tc: TaskCohorts, n: int = 100, seed: str = "42") -> DataFrame:
    """The drawn sessions with their start, day and hour, and their keyword and category lists."""
    return stratified_session_sample(
        tc.cohort,
        task_sample_quota(tc, n),
        n=n,
        seed=seed,
        keys=["task_id"],
        carry=["search_keywords", "click_category_ids"],
    )


def task_session_random_extract(tc: TaskCohorts, n: int = 100, seed: str = "42") -> DataFrame:
    """The sample as text: start time ``yyyy-MM-dd HH:mm:ss`` and comma-joined sorted lists."""
    return _random_extract_text(task_stratified_sample(tc, n, seed))


def _random_extract_text(sample: DataFrame) -> DataFrame:
    return sample.select(
        "task_id",
        "session_id",
        time_text("start_time").alias("start_time"),
        F.array_join("search_keywords", ",").alias("search_keywords"),
        join_ids("click_category_ids").alias("click_category_ids"),
    )


def _category_counts(tc: TaskCohorts, counts: DataFrame | None) -> DataFrame:
    return counts if counts is not None else tc.cohort_category_counts()


def task_top10_category(tc: TaskCohorts, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """Per request, the ``k`` categories of its cohort's actions with the most clicks, orders, payments.

    ``counts`` are the per-(request, session, category) counts of the cohort
    (:meth:`TaskCohorts.cohort_category_counts`); they are summed per category.
    """
    per_session = _category_counts(tc, counts)
    scorecard = per_session.groupBy("task_id", "category_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("pay_count").cast("bigint").alias("pay_count"),
    )
    ranked = top_categories(scorecard, k, keys=["task_id"])
    return ranked.select("task_id", "category_id", "click_count", "order_count", "pay_count")


def task_top10_session(
    tc: TaskCohorts,
    k: int = 10,
    counts: DataFrame | None = None,
    top_category: DataFrame | None = None,
) -> DataFrame:
    """Per request and top category, the ``k`` cohort sessions that clicked it most."""
    per_session = _category_counts(tc, counts)
    categories = top_category if top_category is not None else task_top10_category(tc, k, per_session)
    clicks = per_session.where(F.col("click_count") > 0).select("task_id", "category_id", "session_id", "click_count")
    ranked = top_sessions(clicks, k, categories, keys=["task_id"])
    return ranked.select("task_id", "category_id", "session_id", "click_count")


def task_session_detail(tc: TaskCohorts, sample: DataFrame, top_session: DataFrame) -> DataFrame:
    """Every in-range action of a sampled or top session, each action row once.

    The chosen sessions are at most ``n + k * k`` per request, a bound that
    makes their broadcast safe; only their rows are read back from the log.
    """
    chosen = sample.select("task_id", "session_id").unionByName(top_session.select("task_id", "session_id"))
    detail = tc.actions_of(chosen)
    return detail.select(
        "task_id",
        "user_id",
        "session_id",
        "page_id",
        time_text("action_time").alias("action_time"),
        "search_keyword",
        "click_category_id",
        "click_product_id",
        *[join_ids(c).alias(c) for c in ID_LIST_COLUMNS],
    )


@dataclass
class ReportFrames:
    """The five result frames of a batch of requests, keyed by task_id."""

    session_aggr_stat: DataFrame
    session_random_extract: DataFrame
    session_detail: DataFrame
    top10_category: DataFrame
    top10_session: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RESULT_TABLES}


def report_frames(
    spark: SparkSession, tc: TaskCohorts, n: int = 100, k: int = 10, seed: str = "42", keep: bool = False
) -> ReportFrames:
    """All five result frames from one set of cohorts (lazy; nothing runs yet).

    With ``keep``, the sample and the top lists, which the detail export reads
    again, are persisted in ``tc``; they hold at most ``n + k + k * k`` rows
    per request.
    """
    counts = tc.cohort_category_counts()
    top_cat = task_top10_category(tc, k, counts)
    top_sess = task_top10_session(tc, k, counts, top_cat)
    sample = task_stratified_sample(tc, n, seed)
    if keep:
        top_cat, top_sess, sample = tc.keep(top_cat), tc.keep(top_sess), tc.keep(sample)
    return ReportFrames(
        session_aggr_stat=task_session_aggr_stat(spark, tc),
        session_random_extract=_random_extract_text(sample),
        session_detail=task_session_detail(tc, sample, top_sess),
        top10_category=top_cat,
        top10_session=top_sess,
    )


def _chunks(tasks: list[TaskParams], size: int) -> list[list[TaskParams]]:
    return [tasks[i : i + size] for i in range(0, len(tasks), size)]


def run_session_report(
    spark: SparkSession,
    raw_actions: DataFrame,
    users: DataFrame,
    tasks: Sequence[TaskParams],
    output_dir: str | None = None,
    jdbc: Mapping[str, object] | None = None,
    n: int = 100,
    k: int = 10,
    seed: str = "42",
    day_partials: DataFrame | None = None,
) -> DataFrame:
    """Run the report for ``tasks`` and write the five result tables; return rows written.

    Results go to parquet tables below ``output_dir`` (a rerun replaces each
    task's earlier rows) and, when ``jdbc`` is given (``url`` and optional
    ``properties``, ``batch_size``, ``num_partitions``), are appended to
    relational tables of the same names. Requests are served in passes of up
    to :data:`MAX_TASKS_PER_PASS`, each pass reading the action log once.
    Given ``day_partials``, sessions are formed from these stored summaries instead of the log.
    Returns ``(task_id, table_name, row_count)``: the rows written per task.
    """
    if output_dir is None and jdbc is None:
        raise ValueError("give an output_dir, a jdbc target or both")
    counts: list[tuple[int, str, int]] = []
    for batch in _chunks(list(tasks), MAX_TASKS_PER_PASS):
        tc = build_task_cohorts(spark, raw_actions, users, batch, day_partials).persist()
        try:
            frames = report_frames(spark, tc, n=n, k=k, seed=seed, keep=True).as_dict()
            per_table: dict[str, dict[int, int]] = {}
            for table, frame in frames.items():
                if output_dir is not None:
                    written = replace_task_rows(frame, output_dir, table, [t.task_id for t in batch])
                else:
                    written = frame
                if jdbc is not None:
                    append_jdbc(
                        written,
                        url=str(jdbc["url"]),
                        table=table,
                        properties=jdbc.get("properties"),
                        batch_size=int(jdbc.get("batch_size", 1000)),
                        num_partitions=jdbc.get("num_partitions"),
                    )
                per_table[table] = {r["task_id"]: r["n"] for r in written.groupBy("task_id").agg(F.count(F.lit(1)).alias("n")).collect()}
            for t in batch:
                for table in RESULT_TABLES:
                    counts.append((t.task_id, table, int(per_table[table].get(t.task_id, 0))))
        finally:
            tc.unpersist()
    return spark.createDataFrame(counts, "task_id bigint, table_name string, row_count bigint")


def task_distinct_categories(tc: TaskCohorts) -> DataFrame:
    """Per request, the categories its cohort clicked, ordered or paid for."""
    return tc.cohort_category_counts().select("task_id", "category_id").distinct()


def task_category_kind_counts(tc: TaskCohorts, kind: str) -> DataFrame:
    """Per request, ``kind`` ('click', 'order' or 'pay') events per category, categories with none left out."""
    column = f"{kind}_count"
    counts = tc.cohort_category_counts().groupBy("task_id", "category_id").agg(
        F.sum(column).cast("bigint").alias(column)
    )
    return counts.where(F.col(column) > 0)


def task_length_histogram(spark: SparkSession, tc: TaskCohorts, measure: str) -> DataFrame:
    """Per request, cohort sessions in each bucket of ``measure`` ('visit_length' or 'step_length'), zeros included."""
    from clicklens.operators.stats import bucket_counts
    from clicklens.schemas import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS

    buckets = VISIT_LENGTH_BUCKETS if measure == "visit_length" else STEP_LENGTH_BUCKETS
    counts = task_ids_frame(spark, tc.tasks).join(bucket_counts(tc.cohort, keys=["task_id"]), "task_id", "left")
    rows = [
        F.struct(F.lit(label).alias("bucket"), F.coalesce(F.col(f"{measure}_{label}"), F.lit(0)).cast("bigint").alias("session_count"))
        for label, _, _ in buckets
    ]
    return counts.select("task_id", F.inline(F.array(*rows)))
