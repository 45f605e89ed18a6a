"""Runnable jobs: each reads the source tables below ``base_dir`` and returns its result.

Every function takes ``(spark, base_dir)`` plus optional parameters with the
defaults of the report, so it can be called from a scheduler, a notebook or a
command line alike. ``base_dir`` holds ``user_visit_action.parquet``,
``user_info.parquet`` and ``session_task.parquet`` (files or folders). Jobs
that store a table write below ``output_dir`` (see
:func:`clicklens.session.default_output_dir`) and return the stored table.
Request-based jobs take a ``task_id``; without one they run the most recently
created runnable session-analysis request. Without ``output_dir``, each
source folder gets its own output folder (named by a hash of its path), so
tables and state of different action logs never mix.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import actions as act
from clicklens.operators import audience as aud
from clicklens.operators import categories as cat
from clicklens.operators import cooccurrence as together
from clicklens.operators import keywords as kw
from clicklens.operators import sessions as ses
from clicklens.operators import stats as st
from clicklens.operators.features import user_daily_features as features_before_each_day
from clicklens.operators.paths import frequent_click_paths as mine_click_paths
from clicklens.operators.retention import user_retention as returning_users
from clicklens.operators.search import search_conversion as credit_searches
from clicklens.plans import report as rep
from clicklens.plans import report_diff as diff
from clicklens.plans import visits
from clicklens.plans.cohort import TaskCohorts, build_task_cohorts
from clicklens.plans.queue import Report
from clicklens.plans.queue import process_request_queue as serve_queue
from clicklens.plans.tasks import TaskParams, collect_runnable_tasks, get_task, latest_runnable_task_id
from clicklens.plans.tasks import load_session_tasks as parse_tasks
from clicklens.schemas import ACTION_COLUMNS, SESSION_COLUMNS, USER_ATTRIBUTE_COLUMNS
from clicklens.session import default_output_dir, qualified_path
from clicklens.sinks.parquet import replace_task_rows, write_table
from clicklens.sources.tables import (
    ACTIONS_TABLE, CATALOG_PREFIX, catalog_name, read_actions, read_tasks, read_users, table_path,
)
from clicklens.sources.tables import scan_catalog_table as catalog_table

# ---------------------------------------------------------------- shared inputs


def typed_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.normalize_actions(read_actions(spark, base_dir))


def sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ses.session_rollup(typed_actions(spark, base_dir))


def sessions_with_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return ses.join_session_user(sessions(spark, base_dir), read_users(spark, base_dir))


def _task_cohorts(spark: SparkSession, base_dir: str, task_id: int | None) -> TaskCohorts:
    raw_tasks = read_tasks(spark, base_dir)
    if task_id is None:
        task_id = latest_runnable_task_id(raw_tasks)
    task = get_task(parse_tasks(raw_tasks), task_id)
    return build_task_cohorts(spark, read_actions(spark, base_dir), read_users(spark, base_dir), [task])


# ---------------------------------------------------------------- action rows


def normalize_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed action rows: parsed day and time, null for empty keywords, integer id lists."""
    return typed_actions(spark, base_dir)


def scan_actions_date_range(
    spark: SparkSession, base_dir: str, start_date=None, end_date=None
) -> DataFrame:
    """Raw action rows whose stored day lies in ``[start_date, end_date]`` (open when missing)."""
    return act.scan_actions_date_range(read_actions(spark, base_dir), start_date, end_date)


def scan_catalog_table(spark: SparkSession, base_dir: str = CATALOG_PREFIX, name: str = ACTIONS_TABLE) -> DataFrame:
    """Every row of a catalog table or temporary view, unchanged; a name that the catalog lacks is an error.

    ``base_dir`` is ``catalog:`` or ``catalog:<database>``, as for every other job
    that is to read the catalog. A folder is refused: its files are not in the catalog.
    """
    if not base_dir.startswith(CATALOG_PREFIX):
        raise ValueError(f"{base_dir} is not a catalog; give catalog: or catalog:<database>")
    return catalog_table(spark, catalog_name(base_dir, name))


def explode_category_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category touched by an action: ``(session_id, category_id, kind)``."""
    return act.explode_category_events(typed_actions(spark, base_dir))


def dedupe_actions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the action log without exact repeats and return the stored table."""
    out = _source_output(spark, base_dir, output_dir)
    path = write_table(act.dedupe_actions(read_actions(spark, base_dir)), out, "user_visit_action_dedup")
    return spark.read.parquet(path).select(*ACTION_COLUMNS)


def late_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions stored in a later day's partition than the day they happened."""
    return act.late_actions(typed_actions(spark, base_dir))


def action_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored day text: row count and the count of each defect the jobs tolerate."""
    return act.action_quality_report(read_actions(spark, base_dir))


def hourly_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions by hour of day and kind."""
    return act.hourly_activity_profile(typed_actions(spark, base_dir))


# ---------------------------------------------------------------- sessions


def session_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per session."""
    return sessions(spark, base_dir)


def join_session_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of registered users with their attributes."""
    return sessions_with_users(spark, base_dir)


def orphan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions without a registered user, with the reason."""
    return ses.orphan_sessions(sessions(spark, base_dir), read_users(spark, base_dir))


def user_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sessions, steps, seconds, first start, last end, registration."""
    return ses.user_session_summary(sessions(spark, base_dir), read_users(spark, base_dir))


def session_hash_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: str = "42") -> DataFrame:
    """A reproducible fraction of all sessions, chosen by seeded hash."""
    return ses.session_hash_sample(sessions(spark, base_dir), fraction, seed)


def hourly_session_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sessions by day and hour of start."""
    return ses.hourly_session_starts(sessions(spark, base_dir))


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sessions counted in the 9 duration and 6 step-count buckets."""
    return st.session_length_histogram(sessions(spark, base_dir))


def daily_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start day: session count and bucket shares."""
    return st.daily_session_stats(sessions(spark, base_dir))


def session_stats_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user city: session count and bucket shares."""
    return st.session_stats_by_city(sessions_with_users(spark, base_dir))


def heavy_users(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The users with the most action rows and their share of all rows."""
    return kw.heavy_users(read_actions(spark, base_dir), k)


# ---------------------------------------------------------------- categories and keywords


def category_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click, order and pay counts for every category."""
    return cat.category_scorecard(typed_actions(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest categories over all actions."""
    return cat.top_categories(cat.category_scorecard(typed_actions(spark, base_dir)), k)


def category_daily_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category scorecard per stored day."""
    return cat.category_daily_scorecard(typed_actions(spark, base_dir))


def category_conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: orders per click and payments per order."""
    return cat.category_conversion_funnel(cat.category_scorecard(typed_actions(spark, base_dir)))


def category_session_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: distinct sessions per kind and distinct users."""
    actions = typed_actions(spark, base_dir)
    return cat.category_session_reach(actions, ses.session_rollup(actions))


def product_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click, order and pay counts for every product."""
    return cat.product_scorecard(typed_actions(spark, base_dir))


def top_products_per_category(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each of the ten top categories, its ``k`` most clicked products."""
    actions = typed_actions(spark, base_dir)
    top = cat.top_categories(cat.category_scorecard(actions), 10)
    return cat.top_products_per_category(actions, top, k)


def session_category_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per (category, session)."""
    return cat.session_category_clicks(typed_actions(spark, base_dir))


def top_sessions_per_category(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each of the ``k`` top categories, its ``k`` most active sessions."""
    actions = typed_actions(spark, base_dir)
    top = cat.top_categories(cat.category_scorecard(actions), k)
    ranked = cat.top_sessions(cat.session_category_clicks(actions), k, top)
    return ranked.select("category_id", "session_id", "click_count")


def top_sessions_all_categories(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every clicked category, its ``k`` most active sessions."""
    return cat.top_sessions(cat.session_category_clicks(typed_actions(spark, base_dir)), k)


def top_categories_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per stored day, its ``k`` hottest categories."""
    return cat.top_categories(cat.category_daily_scorecard(typed_actions(spark, base_dir)), k, keys=["date"])


def top_categories_by_city(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per user city, its ``k`` hottest categories."""
    actions = typed_actions(spark, base_dir)
    with_users = ses.join_session_user(ses.session_rollup(actions), read_users(spark, base_dir))
    return cat.top_categories_by_city(actions, with_users, k)


def top_search_keywords(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keywords searched in the most sessions."""
    return kw.top_search_keywords(read_actions(spark, base_dir), k)


def keyword_click_categories(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per keyword, the ``k`` categories most often clicked in the same sessions."""
    return kw.keyword_click_categories(sessions(spark, base_dir), k)


# ---------------------------------------------------------------- requests and cohorts


def load_session_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its typed, validated parameters."""
    return parse_tasks(read_tasks(spark, base_dir))


def filter_cohort(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """The sessions one request asks about, with their user attributes."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return tc.cohort.select(*SESSION_COLUMNS, *USER_ATTRIBUTE_COLUMNS)


def join_cohort_actions(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """Every in-range typed action of one request's cohort sessions."""
    return _task_cohorts(spark, base_dir, task_id).cohort_actions().select(*ACTION_COLUMNS)


def sessions_per_hour(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """One request's cohort sessions by day and hour of start."""
    return rep.task_sessions_per_hour(_task_cohorts(spark, base_dir, task_id)).select(
        "day", "hour", "session_count"
    )


def hourly_sample_quota(spark: SparkSession, base_dir: str, task_id: int | None = None, n: int = 100) -> DataFrame:
    """One request's sample quota per day and hour."""
    return rep.task_sample_quota(_task_cohorts(spark, base_dir, task_id), n).select(
        "day", "hour", "session_count", "quota"
    )


def stratified_session_sample(
    spark: SparkSession, base_dir: str, task_id: int | None = None, n: int = 100, seed: str = "42"
) -> DataFrame:
    """One request's stratified seeded sample of sessions."""
    return rep.task_stratified_sample(_task_cohorts(spark, base_dir, task_id), n, seed).select(
        "session_id", "start_time", "day", "hour"
    )


def _stored_result(spark: SparkSession, base_dir: str, output_dir: str | None, table: str, tc: TaskCohorts, rows: DataFrame) -> DataFrame:
    """Make ``rows`` the request's rows of a result table and return them as stored."""
    return replace_task_rows(rows, _source_output(spark, base_dir, output_dir), table, [t.task_id for t in tc.tasks])


def task_session_aggr_stat(
    spark: SparkSession, base_dir: str, task_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Store one request's cohort size and bucket shares."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return _stored_result(spark, base_dir, output_dir, "session_aggr_stat", tc, rep.task_session_aggr_stat(spark, tc))


def task_session_random_extract(
    spark: SparkSession, base_dir: str, task_id: int | None = None, n: int = 100, seed: str = "42", output_dir: str | None = None
) -> DataFrame:
    """Store one request's sample as text rows."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return _stored_result(spark, base_dir, output_dir, "session_random_extract", tc, rep.task_session_random_extract(tc, n, seed))


def task_top10_category(
    spark: SparkSession, base_dir: str, task_id: int | None = None, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Store one request's ``k`` hottest categories."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return _stored_result(spark, base_dir, output_dir, "top10_category", tc, rep.task_top10_category(tc, k))


def task_top10_session(
    spark: SparkSession, base_dir: str, task_id: int | None = None, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Store one request's most active sessions per top category."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return _stored_result(spark, base_dir, output_dir, "top10_session", tc, rep.task_top10_session(tc, k))


def task_session_detail(
    spark: SparkSession,
    base_dir: str,
    task_id: int | None = None,
    n: int = 100,
    k: int = 10,
    seed: str = "42",
    output_dir: str | None = None,
) -> DataFrame:
    """Store every in-range action of one request's sampled and top sessions, once each."""
    tc = _task_cohorts(spark, base_dir, task_id)
    frames = rep.report_frames(spark, tc, n=n, k=k, seed=seed)
    return _stored_result(spark, base_dir, output_dir, "session_detail", tc, frames.session_detail)


def task_cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every runnable request: cohort sessions and in-range cohort actions."""
    tasks = collect_runnable_tasks(load_session_tasks(spark, base_dir))
    schema = "task_id bigint, sessions bigint, actions bigint"
    if not tasks:
        return spark.createDataFrame([], schema)
    results = []
    from clicklens.plans.cohort import MAX_TASKS_PER_PASS

    for i in range(0, len(tasks), MAX_TASKS_PER_PASS):
        batch = tasks[i : i + MAX_TASKS_PER_PASS]
        tc = build_task_cohorts(spark, read_actions(spark, base_dir), read_users(spark, base_dir), batch)
        # A session's step count is the number of its in-range rows, so the
        # cohort's actions are the sum of its sessions' steps.
        sizes = tc.cohort.groupBy("task_id").agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("step_length").alias("actions")
        )
        ids = rep.task_ids_frame(spark, batch)
        results.append(
            ids.join(sizes, "task_id", "left")
            .select(
                "task_id",
                F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"),
            )
        )
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def session_report(
    spark: SparkSession,
    base_dir: str,
    task_id: int | None = None,
    n: int = 100,
    k: int = 10,
    seed: str = "42",
    output_dir: str | None = None,
    jdbc: dict | None = None,
    day_partials: DataFrame | None = None,
) -> DataFrame:
    """Run one request end to end and write its five result tables; rows written per table.

    ``day_partials``, such as :func:`stream_session_partials` keeps, replace the log as the source of sessions.
    """
    raw_tasks = read_tasks(spark, base_dir)
    if task_id is None:
        task_id = latest_runnable_task_id(raw_tasks)
    task = get_task(load_session_tasks(spark, base_dir), task_id)
    out = output_dir or (None if jdbc else os.path.join(_source_output(spark, base_dir, None), "session_report"))
    counts = rep.run_session_report(
        spark, read_actions(spark, base_dir), read_users(spark, base_dir), [task], out, jdbc, n, k, seed, day_partials
    )
    return counts.select("table_name", "row_count")


def session_report_all_tasks(
    spark: SparkSession,
    base_dir: str,
    n: int = 100,
    k: int = 10,
    seed: str = "42",
    output_dir: str | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Run the report for every runnable request; rows written per (task, table).

    Session-analysis requests with unusable parameters are recorded in a
    ``rejected_tasks`` table beside the results and are not run.
    """
    typed = load_session_tasks(spark, base_dir)
    out = output_dir or os.path.join(_source_output(spark, base_dir, None), "session_report")
    rejected = typed.where((F.col("task_type") == "session_analysis") & ~F.col("valid")).select(
        "task_id", F.lit("invalid task_param").alias("reason")
    )
    write_table(rejected, out, "rejected_tasks")
    tasks = collect_runnable_tasks(typed)
    if not tasks:
        return spark.createDataFrame([], "task_id bigint, table_name string, row_count bigint")
    return rep.run_session_report(
        spark, read_actions(spark, base_dir), read_users(spark, base_dir), tasks, out, jdbc, n, k, seed
    )


def task_page_conversion(
    spark: SparkSession, base_dir: str, task_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Store how often one request's cohort moves from each page to each next page."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return _stored_result(spark, base_dir, output_dir, "page_conversion", tc, visits.task_page_conversion(tc))


def task_area_top_product(
    spark: SparkSession, base_dir: str, task_id: int | None = None, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Store the ``k`` products that one request's cohort clicked most in each city."""
    tc = _task_cohorts(spark, base_dir, task_id)
    return _stored_result(spark, base_dir, output_dir, "area_top_product", tc, visits.task_area_top_product(tc, k))


def process_request_queue(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Serve every waiting request with the report of its type; return the request table as it then stands."""
    out = _source_output(spark, base_dir, output_dir)
    actions, users = read_actions(spark, base_dir), read_users(spark, base_dir)

    def stores(table: str, report: Callable[[TaskCohorts], DataFrame]) -> Report:
        def run(tasks: Sequence[TaskParams]) -> None:
            rows = report(build_task_cohorts(spark, actions, users, tasks))
            replace_task_rows(rows, out, table, [t.task_id for t in tasks])

        return run

    reports = {
        "session_analysis": lambda tasks: rep.run_session_report(spark, actions, users, tasks, os.path.join(out, "session_report")),
        "page_conversion": stores("page_conversion", visits.task_page_conversion),
        "area_top_product": stores("area_top_product", visits.task_area_top_product),
    }
    queue = read_tasks(spark, base_dir)
    return serve_queue(spark, queue, out, reports).select("task_id", "task_type", "task_status", "start_time", "finish_time")


def task_report_diff(
    spark: SparkSession, base_dir: str, task_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """What late rows changed in one request's report: run over the log without them, then over the whole log.

    Both runs stay stored; :func:`clicklens.plans.report_diff.compare_report_runs` compares any two.
    """
    raw_tasks = read_tasks(spark, base_dir)
    task = get_task(parse_tasks(raw_tasks), latest_runnable_task_id(raw_tasks) if task_id is None else task_id)
    out, log, users = _source_output(spark, base_dir, output_dir), read_actions(spark, base_dir), read_users(spark, base_dir)
    runs = [diff.store_report_run(spark, rows, users, task, out) for rows in (diff.without_late_rows(log), log)]
    return diff.compare_report_runs(spark, *runs, task.task_id)


# ---------------------------------------------------------------- behaviour across sessions


def search_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per searched keyword: sessions, and those with an order or payment credited to it."""
    return credit_searches(typed_actions(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the users first seen on each day, how many come back on each later day."""
    return returning_users(typed_actions(spark, base_dir))


def audience_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, users and paying sessions by day, city, profession and sex, with all subtotals."""
    return aud.audience_cube(typed_actions(spark, base_dir), sessions_with_users(spark, base_dir))


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that users ordered but have not paid for since."""
    return aud.unpaid_orders(typed_actions(spark, base_dir))


def infer_sessions(spark: SparkSession, base_dir: str, pause_minutes: int = 30, output_dir: str | None = None) -> DataFrame:
    """Sessions formed from the pauses between a user's actions.

    The action log with these sessions' ids is stored in the folder
    ``inferred_sessions``, which the session jobs take as the place of their action log.
    """
    log = aud.inferred_action_log(aud.with_inferred_sessions(read_actions(spark, base_dir), pause_minutes))
    out = os.path.join(_source_output(spark, base_dir, output_dir), "inferred_sessions")
    return aud.inferred_sessions(spark.read.schema(log.schema).parquet(write_table(log, out, f"{ACTIONS_TABLE}.parquet")))


def products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products ordered in the same session, with their lift."""
    return together.products_ordered_together(typed_actions(spark, base_dir))


def category_coclick_components(spark: SparkSession, base_dir: str, m: int = 50) -> DataFrame:
    """Clusters of categories that at least ``m`` sessions click together."""
    return together.category_coclick_components(sessions(spark, base_dir), m)


def category_coclick_rank(spark: SparkSession, base_dir: str, m: int = 50) -> DataFrame:
    """Categories by centrality among those that at least ``m`` sessions click together."""
    return together.category_coclick_rank(sessions(spark, base_dir), m)


def user_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's recent behaviour as it stood before every day they were active."""
    return features_before_each_day(typed_actions(spark, base_dir))


def frequent_click_paths(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sequences of categories that at least ``min_share`` of the sessions click in the same order."""
    return mine_click_paths(typed_actions(spark, base_dir), min_share)


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searched keywords with the term that each is a spelling of."""
    return kw.search_terms(typed_actions(spark, base_dir))


# ---------------------------------------------------------------- loading


def ingest_user_info(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the user dimension with double-loaded copies removed, replacing the previous load."""
    out = _source_output(spark, base_dir, output_dir)
    path = write_table(ses.dedupe_users(read_users(spark, base_dir)), out, "user_info")
    return spark.read.parquet(path)


def ingest_user_visit_action(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store typed actions partitioned by day; rows without a session go to quarantine."""
    from clicklens.sources.ingest import ingest_actions

    out = _source_output(spark, base_dir, output_dir)
    return ingest_actions(spark, read_actions(spark, base_dir), out)


# ---------------------------------------------------------------- one-pass estimates


def approx_sessions_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sessions per clicked category."""
    from clicklens.operators.approx import approx_sessions_per_category as run

    return run(read_actions(spark, base_dir))


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active users per stored day."""
    from clicklens.operators.approx import approx_daily_active_users as run

    return run(typed_actions(spark, base_dir))


def approx_visit_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile session duration per start day."""
    from clicklens.operators.approx import approx_visit_length_quantiles as run

    return run(sessions(spark, base_dir))


def approx_top_keywords(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The most searched keywords with estimated counts, in one pass."""
    from clicklens.operators.approx import approx_top_keywords as run

    return run(read_actions(spark, base_dir), k)


# ---------------------------------------------------------------- incremental


def merge_session_rollup_by_date(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the log into a stored session table one day at a time; return the table."""
    from clicklens.plans.incremental import merge_session_rollup_by_date as run

    # The stored table is state of one action log: by default it lives in that log's own folder.
    return run(spark, read_actions(spark, base_dir), _source_output(spark, base_dir, output_dir))


def session_day_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partial rollups per (session, stored day), mergeable into any range's sessions."""
    return ses.session_day_partials(typed_actions(spark, base_dir)).select(
        "session_id", "date", *ses.PARTIAL_COLUMNS
    )


# ---------------------------------------------------------------- streaming


def _source_output(spark: SparkSession, base_dir: str, output_dir: str | None) -> str:
    """Stateful tables of one source live in their own folder, so two sources never share state."""
    import hashlib

    if output_dir:
        return output_dir
    tag = hashlib.sha1(qualified_path(spark, base_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(default_output_dir(spark), "sources", tag)


def _action_source(base_dir: str) -> str:
    """Where a stream reads the action log: a path, or ``catalog:`` and a table's name."""
    if base_dir.startswith(CATALOG_PREFIX):
        return CATALOG_PREFIX + catalog_name(base_dir, ACTIONS_TABLE)
    return table_path(base_dir, ACTIONS_TABLE)


def stream_session_rollup(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Session summaries maintained from the action stream."""
    from clicklens.streaming import jobs as streams

    return streams.stream_session_rollup(spark, _action_source(base_dir), _source_output(spark, base_dir, output_dir))


def stream_session_partials(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-session, per-day summaries maintained from the action stream, for batch reports to read."""
    from clicklens.streaming import jobs as streams

    return streams.stream_session_partials(spark, _action_source(base_dir), _source_output(spark, base_dir, output_dir))


def stream_category_scorecard(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running category scorecard from the action stream."""
    from clicklens.streaming import jobs as streams

    return streams.stream_category_scorecard(spark, _action_source(base_dir), _source_output(spark, base_dir, output_dir))


def stream_hourly_category_clicks(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clicks per category and event-time hour from the action stream."""
    from clicklens.streaming import jobs as streams

    return streams.stream_hourly_category_clicks(
        spark, _action_source(base_dir), _source_output(spark, base_dir, output_dir)
    )


def stream_top_categories(spark: SparkSession, base_dir: str, k: int = 10, output_dir: str | None = None) -> DataFrame:
    """Live top-k category board from the action stream."""
    from clicklens.streaming import jobs as streams

    return streams.stream_top_categories(spark, _action_source(base_dir), _source_output(spark, base_dir, output_dir), k)


def stream_session_length_histogram(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Session duration and step-count histogram from the action stream."""
    from clicklens.streaming import jobs as streams

    return streams.stream_session_length_histogram(
        spark, _action_source(base_dir), _source_output(spark, base_dir, output_dir)
    )


def stream_task_session_aggr_stat(
    spark: SparkSession, base_dir: str, task_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """One request's bucket statistics from the action stream."""
    from clicklens.streaming import jobs as streams

    raw_tasks = read_tasks(spark, base_dir)
    if task_id is None:
        task_id = latest_runnable_task_id(raw_tasks)
    task = get_task(parse_tasks(raw_tasks), task_id)
    return streams.stream_task_session_aggr_stat(
        spark,
        _action_source(base_dir),
        read_users(spark, base_dir),
        task,
        _source_output(spark, base_dir, output_dir),
    )


def crawler_session_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session with pace, user share and machine-made flags."""
    from clicklens.operators.crawlers import crawler_session_flags as run

    actions = typed_actions(spark, base_dir)
    return run(actions, ses.session_rollup(actions))


# ---------------------------------------------------------------- cohort building blocks


def distinct_categories(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """Categories clicked, ordered or paid for by one request's cohort."""
    return rep.task_distinct_categories(_task_cohorts(spark, base_dir, task_id))


def category_click_counts(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """Clicks per category over one request's cohort actions."""
    return rep.task_category_kind_counts(_task_cohorts(spark, base_dir, task_id), "click")


def category_order_counts(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """Ordered occurrences per category over one request's cohort actions."""
    return rep.task_category_kind_counts(_task_cohorts(spark, base_dir, task_id), "order")


def category_pay_counts(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """Paid occurrences per category over one request's cohort actions."""
    return rep.task_category_kind_counts(_task_cohorts(spark, base_dir, task_id), "pay")


def visit_length_histogram(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """One request's cohort sessions per duration bucket."""
    return rep.task_length_histogram(spark, _task_cohorts(spark, base_dir, task_id), "visit_length")


def step_length_histogram(spark: SparkSession, base_dir: str, task_id: int | None = None) -> DataFrame:
    """One request's cohort sessions per step-count bucket."""
    return rep.task_length_histogram(spark, _task_cohorts(spark, base_dir, task_id), "step_length")


def session_purchase_propensity(spark: SparkSession, base_dir: str, seed: str = "42") -> DataFrame:
    """Every session scored for how likely it ends in a payment, with its train/test split."""
    from clicklens.operators.propensity import session_purchase_propensity as run

    return run(typed_actions(spark, base_dir), read_users(spark, base_dir), seed)


def user_category_affinity(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per registered user, ``k`` categories they have not touched, ranked by learned affinity."""
    from clicklens.operators.affinity import user_category_affinity as run

    actions = typed_actions(spark, base_dir)
    return run(actions, ses.session_rollup(actions), read_users(spark, base_dir), k)
