"""From analysis requests to cohorts: the sessions each request asks about, and their actions.

A batch of requests is served by one pass over the action log:

1. The raw rows are filtered to the union of the requests' date ranges (a
   literal predicate Spark pushes into the parquet scan) and typed.
2. They are rolled up once per (session, stored day) and, separately, counted
   per (session, day, category). Both are aggregations with map-side combine.
3. Each partial is tagged with the ids of the requests whose range holds its
   day (a literal array, at most one entry per request). A session's partials
   are merged once for all requests that see the same days of it, which is
   nearly always one row per session, however many requests overlap.
4. Sessions join the user dimension. Only then are they paired with their
   requests, whose filters keep the cohorts at once, keyed by ``task_id`` from here on.

Sessions are cut at the range bounds by the stored ``date`` only, exactly as
when the rows themselves are filtered, so the merge of a request's day
partials equals the rollup of its in-range rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.times import seconds_between
from clicklens.operators.actions import date_range_condition, explode_category_events, normalize_actions
from clicklens.operators.categories import kind_counts
from clicklens.operators.sessions import (
    PARTIAL_COLUMNS, join_session_user, merge_session_partials, session_day_partials, session_rollup,
)
from clicklens.plans.tasks import TASK_PARAM_COLUMNS, TaskParams, params_frame

# Requests served by one pass; more are processed in further passes. The
# literal array of request ids and the broadcast parameter table stay small.
MAX_TASKS_PER_PASS = 64


def _in_range(day: Column, task: TaskParams) -> Column:
    """A typed stored day inside the request's range; any day, null included, when it has none."""
    if task.start_date is None and task.end_date is None:
        return F.lit(True)
    cond = day.isNotNull()
    if task.start_date is not None:
        cond = cond & (day >= F.lit(task.start_date))
    if task.end_date is not None:
        cond = cond & (day <= F.lit(task.end_date))
    return cond


def _task_ids_for_day(day: Column, tasks: Sequence[TaskParams]) -> Column:
    """The ids of the requests whose range holds ``day``, as a literal-driven array."""
    ids = F.array(*[F.when(_in_range(day, t), F.lit(t.task_id).cast("bigint")) for t in tasks])
    return F.array_compact(ids)


def tag_tasks(df: DataFrame, tasks: Sequence[TaskParams], day: str = "date") -> DataFrame:
    """Rows of ``df`` paired with every request whose range holds their typed ``day`` (``task_id`` first)."""
    if len(tasks) == 1:
        t = tasks[0]
        return df.where(_in_range(F.col(day), t)).select(F.lit(t.task_id).cast("bigint").alias("task_id"), "*")
    return df.select(F.explode(_task_ids_for_day(F.col(day), tasks)).alias("task_id"), "*")


def sessions_by_task_ids(partials: DataFrame, tasks: Sequence[TaskParams]) -> DataFrame:
    """Sessions merged from their day partials, with ``task_ids``, the requests that see a session like this.

    A session has one row for each set of its days that some request's range
    holds. Its few days come together in one row, so merging them needs no further shuffle.
    """
    tagged = partials.withColumn("task_ids", _task_ids_for_day(F.col("date"), tasks))
    sessions = tagged.groupBy("session_id").agg(F.collect_list(F.struct("task_ids", *PARTIAL_COLUMNS)).alias("days")).select(
        "session_id", "days", F.array_distinct(F.flatten("days.task_ids")).alias("ids"))

    def seen_by(task_id: Column) -> Column:
        return F.transform("days", lambda d: F.array_contains(d["task_ids"], task_id))

    views = F.transform(F.array_distinct(F.transform("ids", seen_by)), lambda seen: F.struct(
        F.filter("ids", lambda t: seen_by(t) == seen).alias("task_ids"),
        F.filter("days", lambda d, i: F.get(seen, i)).alias("days"),
    ))
    return sessions.select("session_id", F.inline(views)).select(
        "task_ids",
        "session_id",
        F.array_max("days.user_id").alias("user_id"),
        F.array_min("days.start_time").alias("start_time"),
        F.array_max("days.end_time").alias("end_time"),
        F.aggregate("days.step_length", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("step_length"),
        F.array_sort(F.array_distinct(F.flatten("days.search_keywords"))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten("days.click_category_ids"))).alias("click_category_ids"),
    ).withColumn("visit_length", seconds_between("start_time", "end_time"))


def day_in_task_range(day: Column, task_id: Column, tasks: Sequence[TaskParams]) -> Column:
    """True when ``day`` lies in the range of the request ``task_id`` (one of ``tasks``)."""
    if len(tasks) == 1:
        return _in_range(day, tasks[0])
    return F.array_contains(_task_ids_for_day(day, tasks), task_id)


def scan_for_tasks(raw: DataFrame, tasks: Sequence[TaskParams]) -> DataFrame:
    """Raw rows in the union of the requests' ranges; the predicate reaches the parquet scan."""
    if any(t.start_date is None and t.end_date is None for t in tasks):
        return raw
    cond = F.lit(False)
    for t in tasks:
        cond = cond | date_range_condition(F.col("date"), t.start_date, t.end_date)
    return raw.where(cond)


def _cohort_condition(get: Callable[[str], Column | None]) -> Column:
    """AND of the active filters; ``get`` returns a parameter's Column or None when it is off.

    Ages filter only when both bounds are given. A null user attribute fails
    any active filter on it. Text compares exactly.
    """
    cond = F.lit(True)
    lo, hi = get("start_age"), get("end_age")
    if lo is not None and hi is not None:
        cond = cond & (lo.isNull() | hi.isNull() | F.col("age").between(lo, hi))
    for param, attr in (("professionals", "professional"), ("cities", "city")):
        values = get(param)
        if values is not None:
            cond = cond & (values.isNull() | F.array_contains(values, F.col(attr)))
    sex = get("sex")
    if sex is not None:
        cond = cond & (sex.isNull() | (F.col("sex") == sex))
    for param, attr in (("keywords", "search_keywords"), ("category_ids", "click_category_ids")):
        values = get(param)
        if values is not None:
            cond = cond & (values.isNull() | F.arrays_overlap(F.col(attr), values))
    return cond


def _literal(value, element_type: str | None = None) -> Column | None:
    if value is None:
        return None
    if element_type is not None:
        return F.array(*[F.lit(v).cast(element_type) for v in value])
    return F.lit(value)


def task_filter_literals(task: TaskParams) -> Column:
    """The cohort filter of one request, with its parameters as literals."""
    literals = {
        "start_age": _literal(task.start_age),
        "end_age": _literal(task.end_age),
        "sex": _literal(task.sex),
        "professionals": _literal(task.professionals, "string"),
        "cities": _literal(task.cities, "string"),
        "keywords": _literal(task.keywords, "string"),
        "category_ids": _literal(task.category_ids, "bigint"),
    }
    return _cohort_condition(literals.get)


def task_filter_columns() -> Column:
    """The cohort filter with each request's parameters read from joined ``p_*`` columns."""
    return _cohort_condition(lambda name: F.col(f"p_{name}"))


@dataclass
class TaskCohorts:
    """Cohorts and cohort category counts of a batch of requests, keyed by task_id."""

    tasks: list[TaskParams]
    typed: DataFrame
    cohort: DataFrame
    category_partials: DataFrame
    _persisted: list[DataFrame] = field(default_factory=list)
    _category_counts: DataFrame | None = None

    def cohort_actions(self) -> DataFrame:
        """Every in-range typed action of a cohort session (``task_id`` first); repeats kept."""
        return self.in_cohort(self.typed).select("task_id", *self.typed.columns)

    def in_cohort(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Rows of a session and day, paired with the requests whose cohort holds the session and whose range the day.

        ``columns`` names further columns of the cohort to add. Rows meet their
        session first, so none is copied for a request that did not choose it.
        """
        paired = rows.join(self.cohort.select("task_id", "session_id", *columns), "session_id")
        return paired.where(day_in_task_range(F.col("date"), F.col("task_id"), self.tasks))

    def actions_of(self, chosen: DataFrame) -> DataFrame:
        """In-range typed actions of a bounded set of ``(task_id, session_id)`` pairs.

        The set is broadcast: rows are first cut to its session ids, so only
        the chosen sessions' rows are paired with overlapping requests.
        """
        chosen = chosen.select("task_id", "session_id").distinct()
        ids = chosen.select("session_id").distinct()
        rows = self.typed.join(F.broadcast(ids), "session_id", "left_semi")
        return tag_tasks(rows, self.tasks).join(F.broadcast(chosen), ["task_id", "session_id"], "left_semi")

    def cohort_category_counts(self) -> DataFrame:
        """(task_id, session_id, category_id) with click, order and pay counts over in-range cohort actions.

        The per-(session, day, category) counts join the cohort's
        (task_id, session_id) pairs on the session, so only cohort sessions
        are paired with their requests; days outside a request's range drop.
        """
        if self._category_counts is not None:
            return self._category_counts
        pairs = self.cohort.select("task_id", "session_id")
        joined = self.category_partials.join(pairs, "session_id", "inner")
        # A single request's partials come from its own range already.
        counted = joined if len(self.tasks) == 1 else joined.where(
            day_in_task_range(F.col("date"), F.col("task_id"), self.tasks)
        )
        return counted.groupBy("task_id", "session_id", "category_id").agg(
            F.sum("click_count").cast("bigint").alias("click_count"),
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("pay_count").cast("bigint").alias("pay_count"),
        )

    def persist(self) -> "TaskCohorts":
        """Keep the frames that several reports read.

        Memory and disk: blocks lost with an executor are rebuilt from lineage.
        """
        self.cohort.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(self.cohort)
        counts = self.cohort_category_counts()
        counts.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(counts)
        self._category_counts = counts
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a frame read by several reports until :meth:`unpersist`."""
        df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        self._category_counts = None


def build_task_cohorts(
    spark: SparkSession,
    raw_actions: DataFrame,
    users: DataFrame,
    tasks: Sequence[TaskParams],
    day_partials: DataFrame | None = None,
) -> TaskCohorts:
    """Per-request cohorts and category counts for a batch of requests.

    ``day_partials``, the stored summaries per session and day, replace the log
    as the source of sessions; category counts and detail rows still read the log.
    """
    tasks = list(tasks)
    if not tasks:
        raise ValueError("no tasks given")
    typed = normalize_actions(scan_for_tasks(raw_actions, tasks))
    events = explode_category_events(typed, keep=["date"]).where(F.col("session_id").isNotNull())
    if len(tasks) == 1 and day_partials is not None:
        sessions = merge_session_partials(tag_tasks(day_partials, tasks), keys=["task_id"])
        category_partials = kind_counts(events, "category_id", keys=["session_id", "date"])
    elif len(tasks) == 1:
        # The scan already holds exactly the request's range: one rollup, no day partials to merge.
        task_key = F.lit(tasks[0].task_id).cast("bigint").alias("task_id")
        sessions = session_rollup(typed).select(task_key, "*")
        category_partials = kind_counts(events, "category_id", keys=["session_id"]).withColumn(
            "date", F.lit(None).cast("date")
        )
    else:
        sessions = sessions_by_task_ids(session_day_partials(typed) if day_partials is None else day_partials, tasks)
        category_partials = kind_counts(events, "category_id", keys=["session_id", "date"])
    if len(tasks) == 1:
        cohort = join_session_user(sessions, users, keys=["task_id"]).where(task_filter_literals(tasks[0]))
    else:
        params = params_frame(spark, tasks).select(
            "task_id", *[F.col(c).alias(f"p_{c}") for c in TASK_PARAM_COLUMNS]
        )
        with_users = join_session_user(sessions, users, keys=["task_ids"]).select(F.explode("task_ids").alias("task_id"), "*").drop("task_ids")
        # One row per request of this pass, so the broadcast is bounded.
        cohort = (
            with_users.join(F.broadcast(params), "task_id", "inner")
            .where(task_filter_columns())
            .select(*with_users.columns)
        )
    return TaskCohorts(
        tasks=tasks, typed=typed, cohort=cohort, category_partials=category_partials
    )


__all__ = [
    "MAX_TASKS_PER_PASS",
    "TaskCohorts",
    "build_task_cohorts",
    "day_in_task_range",
    "scan_for_tasks",
    "sessions_by_task_ids",
    "tag_tasks",
    "task_filter_columns",
    "task_filter_literals",
]
