"""Independent DuckDB statements of what the request-based jobs return.

The request defaults to the most recently created runnable session-analysis
task, as in the jobs. DuckDB's JSON reader takes double quotes only, so the
statements read single-quoted parameter objects after swapping the quotes.
"""

from __future__ import annotations

from clicklens.schemas import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS
from clicklens.operators.duckdb_sql import (
    CATEGORY_ORDER_SQL,
    _ids,
    bucket_ratio_sql,
    category_events_sql,
    normalize_sql,
    parsed_date_sql,
    scorecard_sql,
    session_category_clicks_sql,
    session_rollup_sql,
)


def _text_list(expr: str) -> str:
    items = f"list_filter(string_split({expr}, ','), lambda x: x <> '')"
    return f"CASE WHEN len({items}) > 0 THEN {items} END"


def _whole(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS INT) END"


# Typed request parameters.
LOAD_SESSION_TASKS_SQL = f"""
WITH j AS (
  SELECT task_id, task_type, create_time,
    CASE WHEN json_type(TRY_CAST(replace(task_param, '''', '"') AS JSON)) = 'OBJECT'
         THEN TRY_CAST(replace(task_param, '''', '"') AS JSON) END AS j
  FROM session_task
), c AS (
  SELECT *, {_ids("(j->>'categoryIds')").replace(" AS (j->>'categoryIds')", "")} AS cat FROM j
)
SELECT task_id, task_type, j IS NOT NULL AS valid,
  {parsed_date_sql("(j->>'startDate')")} AS start_date,
  {parsed_date_sql("(j->>'endDate')")} AS end_date,
  {_whole("(j->>'startAge')")} AS start_age,
  {_whole("(j->>'endAge')")} AS end_age,
  NULLIF(j->>'sex', '') AS sex,
  {_text_list("(j->>'professionals')")} AS professionals,
  {_text_list("(j->>'cities')")} AS cities,
  {_text_list("(j->>'keywords')")} AS keywords,
  CASE WHEN len(cat) > 0 THEN cat END AS category_ids
FROM c
"""

LATEST_TASK_SQL = f"""
SELECT task_id FROM ({LOAD_SESSION_TASKS_SQL}) t
JOIN session_task USING (task_id)
WHERE t.task_type = 'session_analysis' AND t.valid
ORDER BY session_task.create_time DESC, task_id DESC LIMIT 1
"""

RUNNABLE_TASKS_SQL = f"SELECT task_id FROM ({LOAD_SESSION_TASKS_SQL}) t WHERE task_type = 'session_analysis' AND valid"


def cohort_ctes(selection: str) -> str:
    """CTEs ``task``, ``typed`` (in-range typed actions), ``sessions``, ``cohort`` and ``cohort_actions``.

    ``selection`` is a query returning the task ids to run.
    """
    d = parsed_date_sql("a.date")
    in_range = (
        f"(task.start_date IS NULL AND task.end_date IS NULL) OR ({d} IS NOT NULL "
        f"AND (task.start_date IS NULL OR {d} >= task.start_date) AND (task.end_date IS NULL OR {d} <= task.end_date))"
    )
    typed = normalize_sql(
        f"SELECT task.task_id, a.* FROM user_visit_action a JOIN task ON {in_range}", keys="task_id"
    )
    return f"""
task AS (SELECT * FROM ({LOAD_SESSION_TASKS_SQL}) t WHERE task_id IN ({selection})),
typed AS ({typed}),
sessions AS ({session_rollup_sql("SELECT * FROM typed", keys="task_id")}),
cohort AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex
  FROM sessions s
  JOIN (SELECT DISTINCT user_id, age, professional, city, sex FROM user_info) u ON s.user_id = u.user_id
  JOIN task ON task.task_id = s.task_id
  WHERE s.user_id <> 0
    AND (task.start_age IS NULL OR task.end_age IS NULL OR u.age BETWEEN task.start_age AND task.end_age)
    AND (task.professionals IS NULL OR list_contains(task.professionals, u.professional))
    AND (task.cities IS NULL OR list_contains(task.cities, u.city))
    AND (task.sex IS NULL OR u.sex = task.sex)
    AND (task.keywords IS NULL OR len(list_intersect(s.search_keywords, task.keywords)) > 0)
    AND (task.category_ids IS NULL OR len(list_intersect(s.click_category_ids, task.category_ids)) > 0)
),
cohort_actions AS (
  SELECT * FROM typed WHERE (task_id, session_id) IN (SELECT (task_id, session_id) FROM cohort)
)"""


def report_ctes(selection: str, n: int = 100, k: int = 10, seed: str = "42") -> str:
    """:func:`cohort_ctes` plus ``per_hour``, ``quota``, ``sample``, ``top_category`` and ``top_session``."""
    return f"""{cohort_ctes(selection)},
per_hour AS (
  SELECT task_id, CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INT) AS hour, count(*) AS session_count
  FROM cohort WHERE start_time IS NOT NULL GROUP BY ALL
),
quota AS (
  SELECT p.*, CAST(least(p.session_count,
      floor(p.session_count / sum(p.session_count) OVER (PARTITION BY p.task_id, p.day) * ({n} // d.days))) AS BIGINT) AS quota
  FROM per_hour p JOIN (SELECT task_id, count(DISTINCT day) AS days FROM per_hour GROUP BY task_id) d USING (task_id)
),
ranked AS (
  SELECT c.*, CAST(c.start_time AS DATE) AS day, CAST(hour(c.start_time) AS INT) AS hour,
    row_number() OVER (PARTITION BY c.task_id, CAST(c.start_time AS DATE), hour(c.start_time)
                       ORDER BY md5('{seed}:' || c.session_id), c.session_id) AS draw
  FROM cohort c WHERE c.start_time IS NOT NULL
),
sample AS (
  SELECT r.* FROM ranked r JOIN quota q ON r.task_id = q.task_id AND r.day = q.day AND r.hour = q.hour
  WHERE r.draw <= q.quota
),
scorecard AS ({scorecard_sql(category_events_sql("SELECT * FROM cohort_actions", keep="task_id"), keys="task_id")}),
top_category AS (
  SELECT * FROM scorecard QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY {CATEGORY_ORDER_SQL}) <= {k}
),
clicks AS ({session_category_clicks_sql("SELECT * FROM cohort_actions", keys="task_id")}),
top_session AS (
  SELECT c.* FROM clicks c JOIN top_category t ON c.task_id = t.task_id AND c.category_id = t.category_id
  QUALIFY row_number() OVER (PARTITION BY c.task_id, c.category_id ORDER BY c.click_count DESC, c.session_id) <= {k}
)"""


LATEST = LATEST_TASK_SQL
SESSION_COLS = "session_id, user_id, start_time, end_time, visit_length, step_length, search_keywords, click_category_ids"
ACTION_COLS = (
    "date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, "
    "order_category_ids, order_product_ids, pay_category_ids, pay_product_ids"
)

# Cohort of the latest runnable request.
FILTER_COHORT_SQL = f"WITH {cohort_ctes(LATEST)} SELECT {SESSION_COLS}, age, professional, city, sex FROM cohort"

# In-range actions of that cohort.
JOIN_COHORT_ACTIONS_SQL = f"WITH {cohort_ctes(LATEST)} SELECT {ACTION_COLS} FROM cohort_actions"

SESSIONS_PER_HOUR_SQL = f"WITH {report_ctes(LATEST)} SELECT day, hour, session_count FROM per_hour"

HOURLY_SAMPLE_QUOTA_SQL = f"WITH {report_ctes(LATEST)} SELECT day, hour, session_count, quota FROM quota"

STRATIFIED_SESSION_SAMPLE_SQL = f"WITH {report_ctes(LATEST)} SELECT session_id, start_time, day, hour FROM sample"

TASK_SESSION_RANDOM_EXTRACT_SQL = f"""WITH {report_ctes(LATEST)}
SELECT task_id, session_id, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
  array_to_string(search_keywords, ',') AS search_keywords,
  array_to_string(click_category_ids, ',') AS click_category_ids
FROM sample"""

TASK_SESSION_AGGR_STAT_SQL = (
    f"WITH {cohort_ctes(LATEST)} SELECT ({LATEST}) AS task_id, * FROM ({bucket_ratio_sql('SELECT * FROM cohort')}) r"
)

TASK_TOP10_CATEGORY_SQL = (
    f"WITH {report_ctes(LATEST)} SELECT task_id, category_id, click_count, order_count, pay_count FROM top_category"
)

TASK_TOP10_SESSION_SQL = f"WITH {report_ctes(LATEST)} SELECT task_id, category_id, session_id, click_count FROM top_session"

TASK_SESSION_DETAIL_SQL = f"""WITH {report_ctes(LATEST)}
SELECT task_id, user_id, session_id, page_id, strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
  search_keyword, click_category_id, click_product_id,
  array_to_string(order_category_ids, ',') AS order_category_ids,
  array_to_string(order_product_ids, ',') AS order_product_ids,
  array_to_string(pay_category_ids, ',') AS pay_category_ids,
  array_to_string(pay_product_ids, ',') AS pay_product_ids
FROM cohort_actions
WHERE (task_id, session_id) IN (SELECT (task_id, session_id) FROM sample UNION SELECT (task_id, session_id) FROM top_session)
"""

TASK_COHORT_SIZES_SQL = f"""WITH {cohort_ctes(RUNNABLE_TASKS_SQL)}
SELECT task.task_id,
  (SELECT count(*) FROM cohort c WHERE c.task_id = task.task_id) AS sessions,
  (SELECT count(*) FROM cohort_actions a WHERE a.task_id = task.task_id) AS actions
FROM task
"""

# The streaming statistics of a request end equal to the batch ones.
STREAM_TASK_SESSION_AGGR_STAT_SQL = TASK_SESSION_AGGR_STAT_SQL

DISTINCT_CATEGORIES_SQL = f"WITH {report_ctes(LATEST)} SELECT DISTINCT task_id, category_id FROM scorecard"

CATEGORY_CLICK_COUNTS_SQL = f"WITH {report_ctes(LATEST)} SELECT task_id, category_id, click_count FROM scorecard WHERE click_count > 0"

CATEGORY_ORDER_COUNTS_SQL = f"WITH {report_ctes(LATEST)} SELECT task_id, category_id, order_count FROM scorecard WHERE order_count > 0"

CATEGORY_PAY_COUNTS_SQL = f"WITH {report_ctes(LATEST)} SELECT task_id, category_id, pay_count FROM scorecard WHERE pay_count > 0"


def _histogram_sql(measure: str, buckets) -> str:
    parts = []
    for label, low, high in buckets:
        cond = f"{measure} >= {low}" + (f" AND {measure} <= {high}" if high is not None else "")
        parts.append(
            f"SELECT task.task_id, '{label}' AS bucket, "
            f"(SELECT count(*) FROM cohort c WHERE c.task_id = task.task_id AND {cond}) AS session_count FROM task"
        )
    return f"WITH {cohort_ctes(LATEST)} " + " UNION ALL ".join(parts)


VISIT_LENGTH_HISTOGRAM_SQL = _histogram_sql("visit_length", VISIT_LENGTH_BUCKETS)
STEP_LENGTH_HISTOGRAM_SQL = _histogram_sql("step_length", STEP_LENGTH_BUCKETS)

# Moves from page to page in that cohort's sessions; a visit ends where another page, or nothing, follows.
TASK_PAGE_CONVERSION_SQL = f"""
WITH {cohort_ctes(LATEST)},
steps AS (
  SELECT task_id, page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM (SELECT DISTINCT task_id, session_id, action_time, page_id FROM cohort_actions WHERE page_id IS NOT NULL AND action_time IS NOT NULL) d
),
moves AS (SELECT task_id, from_page, to_page, count(*) AS moves FROM steps WHERE to_page IS DISTINCT FROM from_page GROUP BY ALL)
SELECT task_id, from_page, to_page, moves, moves / sum(moves) OVER (PARTITION BY from_page) AS conversion FROM moves
"""

# The ten products that cohort clicked most in each city.
TASK_AREA_TOP_PRODUCT_SQL = f"""
WITH {cohort_ctes(LATEST)},
counts AS (
  SELECT a.task_id, c.city, a.click_product_id AS product_id, count(*) AS click_count
  FROM cohort_actions a JOIN cohort c ON c.session_id = a.session_id WHERE a.click_product_id IS NOT NULL GROUP BY ALL
)
SELECT task_id, city, CAST(row_number() OVER (PARTITION BY city ORDER BY click_count DESC, product_id) AS INT) AS rank, product_id, click_count
FROM counts QUALIFY rank <= 10
"""
