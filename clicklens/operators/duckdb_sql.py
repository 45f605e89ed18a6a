"""Independent DuckDB statements of what the whole-table operators return.

Each constant is a query over the source tables registered as views named
``user_visit_action``, ``user_info`` and ``session_task``. The test suite runs
them in DuckDB and compares their rows with the Spark jobs' results; they are
not used by the jobs themselves.
"""

from __future__ import annotations

from clicklens.schemas import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS


def _ids(column: str) -> str:
    items = (
        f"list_transform(string_split({column}, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim(x) AS BIGINT) END)"
    )
    return f"CASE WHEN {column} IS NOT NULL THEN list_filter({items}, lambda x: x IS NOT NULL) END AS {column}"


def parsed_date_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END"
    )


def normalize_sql(source: str, keys: str = "") -> str:
    """Typed action rows of the raw rows of ``source`` (keeping leading ``keys``)."""
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}
  CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
  user_id, session_id, page_id,
  CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
  NULLIF(search_keyword, '') AS search_keyword,
  click_category_id, click_product_id,
  {_ids('order_category_ids')},
  {_ids('order_product_ids')},
  {_ids('pay_category_ids')},
  {_ids('pay_product_ids')}
FROM ({source}) src
"""


# Typed action rows: parsed day and time, null for empty keywords, integer id lists.
NORMALIZE_ACTIONS_SQL = normalize_sql("SELECT * FROM user_visit_action")


def session_rollup_sql(typed: str, keys: str = "") -> str:
    """Sessions of the typed action rows produced by ``typed`` (per leading ``keys``)."""
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}session_id, max(user_id) AS user_id,
  min(action_time) AS start_time, max(action_time) AS end_time,
  date_diff('second', min(action_time), max(action_time)) AS visit_length,
  count(*) AS step_length,
  list_sort(list_distinct(list(search_keyword))) AS search_keywords,
  list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM ({typed}) a
WHERE session_id IS NOT NULL
GROUP BY {k}session_id
"""


# One summary row per session.
SESSION_ROLLUP_SQL = session_rollup_sql(NORMALIZE_ACTIONS_SQL)

# Registered users, each id once.
DEDUPED_USERS_SQL = "SELECT DISTINCT * FROM user_info"

# Sessions of registered users with their attributes.
JOIN_SESSION_USER_SQL = f"""
SELECT s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
       s.search_keywords, s.click_category_ids, u.age, u.professional, u.city, u.sex
FROM ({SESSION_ROLLUP_SQL}) s
JOIN (SELECT DISTINCT user_id, age, professional, city, sex FROM user_info) u ON s.user_id = u.user_id
WHERE s.user_id <> 0
"""


def category_events_sql(typed: str, keep: str = "") -> str:
    """(session_id, [keep,] category_id, kind) rows of every category an action touches."""
    k = f"{keep}, " if keep else ""
    return f"""
SELECT session_id, {k}click_category_id AS category_id, 'click' AS kind FROM ({typed}) a
  WHERE click_category_id IS NOT NULL
UNION ALL
SELECT session_id, {k}unnest(order_category_ids) AS category_id, 'order' AS kind FROM ({typed}) a
UNION ALL
SELECT session_id, {k}unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM ({typed}) a
"""


EXPLODE_CATEGORY_EVENTS_SQL = category_events_sql(NORMALIZE_ACTIONS_SQL)


def scorecard_sql(events: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}category_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ({events}) e GROUP BY {k}category_id
"""


CATEGORY_SCORECARD_SQL = scorecard_sql(EXPLODE_CATEGORY_EVENTS_SQL)

CATEGORY_ORDER_SQL = "click_count DESC, order_count DESC, pay_count DESC, category_id"


def top_categories_sql(scorecard: str, k: int, keys: str = "") -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    kk = f"{keys}, " if keys else ""
    return f"""
SELECT {kk}CAST(row_number() OVER ({part}ORDER BY {CATEGORY_ORDER_SQL}) AS INT) AS rank,
       category_id, click_count, order_count, pay_count
FROM ({scorecard}) s
QUALIFY rank <= {k}
"""


TOP_CATEGORIES_SQL = top_categories_sql(CATEGORY_SCORECARD_SQL, 10)

CATEGORY_DAILY_SCORECARD_SQL = scorecard_sql(
    category_events_sql(f"SELECT * FROM ({NORMALIZE_ACTIONS_SQL}) t WHERE date IS NOT NULL", keep="date"),
    keys="date",
)

TOP_CATEGORIES_PER_DAY_SQL = top_categories_sql(CATEGORY_DAILY_SCORECARD_SQL, 10, keys="date")

CATEGORY_CONVERSION_FUNNEL_SQL = f"""
SELECT category_id, click_count, order_count, pay_count,
  CASE WHEN click_count > 0 THEN order_count / click_count END AS order_per_click,
  CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_per_order
FROM ({CATEGORY_SCORECARD_SQL}) s
"""


def session_category_clicks_sql(typed: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}click_category_id AS category_id, session_id, count(*) AS click_count
FROM ({typed}) a
WHERE session_id IS NOT NULL AND click_category_id IS NOT NULL
GROUP BY ALL
"""


SESSION_CATEGORY_CLICKS_SQL = session_category_clicks_sql(NORMALIZE_ACTIONS_SQL)

TOP_SESSIONS_ALL_CATEGORIES_SQL = f"""
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INT) AS rank,
       session_id, click_count
FROM ({SESSION_CATEGORY_CLICKS_SQL}) c
QUALIFY rank <= 10
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
SELECT category_id, session_id, click_count FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.category_id ORDER BY c.click_count DESC, c.session_id) AS r
  FROM ({SESSION_CATEGORY_CLICKS_SQL}) c
  WHERE c.category_id IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}) t)
) WHERE r <= 10
"""

CATEGORY_SESSION_REACH_SQL = f"""
WITH ev AS (SELECT * FROM ({EXPLODE_CATEGORY_EVENTS_SQL}) e WHERE session_id IS NOT NULL),
s AS ({SESSION_ROLLUP_SQL})
SELECT ev.category_id,
  count(DISTINCT ev.session_id) FILTER (WHERE kind = 'click') AS click_sessions,
  count(DISTINCT ev.session_id) FILTER (WHERE kind = 'order') AS order_sessions,
  count(DISTINCT ev.session_id) FILTER (WHERE kind = 'pay') AS pay_sessions,
  count(DISTINCT s.user_id) FILTER (WHERE s.user_id <> 0) AS users
FROM ev LEFT JOIN s ON ev.session_id = s.session_id
GROUP BY ev.category_id
"""

PRODUCT_SCORECARD_SQL = f"""
WITH a AS ({NORMALIZE_ACTIONS_SQL}),
ev AS (
  SELECT click_product_id AS product_id, 'click' AS kind FROM a WHERE click_product_id IS NOT NULL
  UNION ALL SELECT unnest(order_product_ids), 'order' FROM a
  UNION ALL SELECT unnest(pay_product_ids), 'pay' FROM a
)
SELECT product_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ev GROUP BY product_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH a AS ({NORMALIZE_ACTIONS_SQL}),
c AS (
  SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS click_count
  FROM a WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL
    AND click_category_id IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}) t)
  GROUP BY 1, 2
)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, product_id) AS INT) AS rank,
       product_id, click_count
FROM c QUALIFY rank <= 10
"""

TOP_CATEGORIES_BY_CITY_SQL = top_categories_sql(
    f"""
SELECT j.city, e.category_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ({EXPLODE_CATEGORY_EVENTS_SQL}) e JOIN ({JOIN_SESSION_USER_SQL}) j ON e.session_id = j.session_id
GROUP BY j.city, e.category_id
""",
    10,
    keys="city",
)

TOP_SEARCH_KEYWORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, searches DESC, keyword) AS INT) AS rank, keyword, sessions, searches
FROM (
  SELECT search_keyword AS keyword, count(DISTINCT session_id) AS sessions, count(*) AS searches
  FROM user_visit_action WHERE search_keyword IS NOT NULL AND search_keyword <> ''
  GROUP BY 1
) QUALIFY rank <= 20
"""

KEYWORD_CLICK_CATEGORIES_SQL = f"""
WITH s AS ({SESSION_ROLLUP_SQL}),
p AS (
  SELECT keyword, category_id, count(*) AS sessions FROM (
    SELECT keyword, unnest(click_category_ids) AS category_id
    FROM (SELECT unnest(search_keywords) AS keyword, click_category_ids FROM s) x
  ) y GROUP BY 1, 2
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY sessions DESC, category_id) AS INT) AS rank,
       category_id, sessions
FROM p QUALIFY rank <= 5
"""

HEAVY_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INT) AS rank, user_id, actions, sessions,
       actions / (SELECT count(*) FROM user_visit_action) AS share
FROM (
  SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions
  FROM user_visit_action WHERE user_id IS NOT NULL AND user_id <> 0 GROUP BY user_id
) QUALIFY rank <= 20
"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""
SELECT CAST(hour(action_time) AS INT) AS hour,
  CASE WHEN search_keyword IS NOT NULL THEN 'search'
       WHEN click_category_id IS NOT NULL THEN 'click'
       WHEN order_category_ids IS NOT NULL THEN 'order'
       WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'other' END AS kind,
  count(*) AS actions
FROM ({NORMALIZE_ACTIONS_SQL}) a WHERE action_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_SESSION_STARTS_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INT) AS hour, count(*) AS sessions
FROM ({SESSION_ROLLUP_SQL}) s WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_SESSIONS_SQL = f"""
SELECT session_id, user_id, start_time, step_length,
  CASE WHEN user_id IS NULL OR user_id = 0 THEN 'no_user' ELSE 'unknown_user' END AS reason
FROM ({SESSION_ROLLUP_SQL}) s
WHERE user_id IS NULL OR user_id = 0 OR user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)
"""

USER_SESSION_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS sessions, sum(step_length) AS steps, coalesce(sum(visit_length), 0) AS seconds,
  min(start_time) AS first_start, max(end_time) AS last_end,
  user_id IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL) AS registered
FROM ({SESSION_ROLLUP_SQL}) s WHERE user_id IS NOT NULL AND user_id <> 0 GROUP BY user_id
"""

SESSION_HASH_SAMPLE_SQL = f"""
SELECT * FROM ({SESSION_ROLLUP_SQL}) s
WHERE CAST(('0x' || substr(md5('42:' || session_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.01
"""

LATE_ACTIONS_SQL = f"""
SELECT session_id, user_id, date, action_time, CAST(date_diff('day', CAST(action_time AS DATE), date) AS INT) AS days_late
FROM ({NORMALIZE_ACTIONS_SQL}) a
WHERE date IS NOT NULL AND action_time IS NOT NULL AND date > CAST(action_time AS DATE)
"""

DEDUPE_ACTIONS_SQL = "SELECT DISTINCT * FROM user_visit_action"

INGEST_USER_INFO_SQL = DEDUPED_USERS_SQL

INGEST_USER_VISIT_ACTION_SQL = f"SELECT * FROM ({NORMALIZE_ACTIONS_SQL}) a WHERE session_id IS NOT NULL"

SCAN_ACTIONS_DATE_RANGE_SQL = "SELECT * FROM user_visit_action"


def _bad_list(column: str) -> str:
    return (
        f"coalesce(list_bool_or(list_transform(string_split({column}, ','), "
        f"lambda x: NOT regexp_full_match(trim(x), '[+-]?[0-9]+'))), false)"
    )


ACTION_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL
)
SELECT date, sum(copies) AS rows,
  coalesce(sum(copies) FILTER (WHERE session_id IS NULL), 0) AS null_session,
  coalesce(sum(copies) FILTER (WHERE NOT coalesce(regexp_full_match(action_time,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)), 0) AS bad_time,
  coalesce(sum(copies) FILTER (WHERE user_id IS NULL), 0) AS null_user,
  coalesce(sum(copies) FILTER (WHERE click_category_id = 0), 0) AS zero_click,
  coalesce(sum(copies) FILTER (WHERE search_keyword = ''), 0) AS empty_keyword,
  coalesce(sum(copies) FILTER (WHERE {_bad_list('order_category_ids')} OR {_bad_list('order_product_ids')}
                        OR {_bad_list('pay_category_ids')} OR {_bad_list('pay_product_ids')}), 0) AS bad_list,
  sum(copies) - count(*) AS repeats
FROM d GROUP BY date
"""


def _bucket_filters(prefix: str, column: str, buckets) -> list[tuple[str, str]]:
    out = []
    for label, low, high in buckets:
        cond = f"{column} >= {low}" + (f" AND {column} <= {high}" if high is not None else "")
        out.append((f"{prefix}_{label}", cond))
    return out


BUCKET_CONDITIONS = _bucket_filters("visit_length", "visit_length", VISIT_LENGTH_BUCKETS) + _bucket_filters(
    "step_length", "step_length", STEP_LENGTH_BUCKETS
)


def bucket_ratio_sql(sessions: str, keys: str = "") -> str:
    """Session count and rounded bucket shares of ``sessions``, grouped by ``keys``."""
    k = f"{keys}, " if keys else ""
    ratios = ",\n  ".join(
        f"CASE WHEN count(*) > 0 THEN floor((200 * count(*) FILTER (WHERE {cond}) + count(*)) / (2 * count(*))) / 100 "
        f"ELSE 0.0 END AS {name}_ratio"
        for name, cond in BUCKET_CONDITIONS
    )
    group = f" GROUP BY {keys}" if keys else ""
    return f"SELECT {k}count(*) AS session_count,\n  {ratios}\nFROM ({sessions}) s{group}"


DAILY_SESSION_STATS_SQL = bucket_ratio_sql(
    f"SELECT *, CAST(start_time AS DATE) AS day FROM ({SESSION_ROLLUP_SQL}) r WHERE start_time IS NOT NULL",
    keys="day",
)

SESSION_STATS_BY_CITY_SQL = bucket_ratio_sql(JOIN_SESSION_USER_SQL, keys="city")

SESSION_LENGTH_HISTOGRAM_SQL = " UNION ALL ".join(
    f"SELECT '{name.split('_length_')[0]}_length' AS measure, '{name.split('_length_')[1]}' AS bucket, "
    f"(SELECT count(*) FROM ({SESSION_ROLLUP_SQL}) s WHERE {cond}) AS session_count"
    for name, cond in BUCKET_CONDITIONS
)

# The session table kept day by day equals the rollup of the rows with a readable day.
MERGE_SESSION_ROLLUP_BY_DATE_SQL = session_rollup_sql(f"SELECT * FROM ({NORMALIZE_ACTIONS_SQL}) t WHERE date IS NOT NULL")

SESSION_DAY_PARTIALS_SQL = f"""
SELECT session_id, date, max(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
  count(*) AS step_length,
  list_sort(list_distinct(list(search_keyword))) AS search_keywords,
  list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM ({NORMALIZE_ACTIONS_SQL}) a WHERE session_id IS NOT NULL GROUP BY session_id, date
"""

# Clicks per category and event-time hour over rows with a valid time.
STREAM_HOURLY_CATEGORY_CLICKS_SQL = f"""
SELECT date_trunc('hour', action_time) AS hour_start, click_category_id AS category_id, count(*) AS click_count
FROM ({NORMALIZE_ACTIONS_SQL}) a
WHERE click_category_id IS NOT NULL AND action_time IS NOT NULL
GROUP BY 1, 2
"""

# The streaming boards end equal to their batch counterparts.
STREAM_SESSION_ROLLUP_SQL = SESSION_ROLLUP_SQL
STREAM_CATEGORY_SCORECARD_SQL = CATEGORY_SCORECARD_SQL
STREAM_TOP_CATEGORIES_SQL = TOP_CATEGORIES_SQL
STREAM_SESSION_LENGTH_HISTOGRAM_SQL = SESSION_LENGTH_HISTOGRAM_SQL

# Each order and payment credited to the keywords its session searched last.
SEARCH_CONVERSION_SQL = f"""
WITH a AS (SELECT * FROM ({NORMALIZE_ACTIONS_SQL}) t WHERE session_id IS NOT NULL AND action_time IS NOT NULL),
s AS (SELECT DISTINCT session_id, action_time, search_keyword AS keyword FROM a WHERE search_keyword IS NOT NULL),
e AS (
  SELECT session_id, action_time, order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL AS ordered,
    pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL AS paid,
    (SELECT max(s.action_time) FROM s WHERE s.session_id = a.session_id AND s.action_time <= a.action_time) AS searched
  FROM a
),
c AS (
  SELECT s.keyword, s.session_id, coalesce(bool_or(e.ordered), false) AS ordered, coalesce(bool_or(e.paid), false) AS paid
  FROM s LEFT JOIN e ON e.session_id = s.session_id AND e.searched = s.action_time
  GROUP BY s.keyword, s.session_id
)
SELECT keyword, count(*) AS sessions, count(*) FILTER (ordered) AS order_sessions, count(*) FILTER (paid) AS pay_sessions,
  count(*) FILTER (ordered) / count(*) AS order_rate
FROM c GROUP BY keyword
"""

# Users active on later days, by the day they were first seen.
USER_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM ({NORMALIZE_ACTIONS_SQL}) t
  WHERE action_time IS NOT NULL AND user_id <> 0
),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS newcomers FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INT) AS days_after, count(*) AS users, count(*) / any_value(newcomers) AS rate
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, days_after
"""

# What was known of a user before each day of activity, by looking back from every day.
USER_DAILY_FEATURES_SQL = f"""
WITH r AS (
  SELECT *, CAST(action_time AS DATE) AS day,
    order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL AS ordered,
    pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL AS paid
  FROM ({NORMALIZE_ACTIONS_SQL}) t WHERE action_time IS NOT NULL AND user_id <> 0
),
e AS (SELECT DISTINCT user_id, day, session_id, click_category_id, ordered, paid FROM r),
d AS (SELECT DISTINCT user_id, day FROM r)
SELECT d.user_id, d.day,
  count(DISTINCT e.session_id) FILTER (e.day >= d.day - 7) AS sessions_7,
  count(DISTINCT e.session_id) FILTER (e.day >= d.day - 28) AS sessions_28,
  count(DISTINCT e.click_category_id) FILTER (e.day >= d.day - 28) AS categories_28,
  count(DISTINCT e.session_id) FILTER (e.day >= d.day - 28 AND ordered) AS order_sessions_28,
  count(DISTINCT e.session_id) FILTER (e.day >= d.day - 28 AND paid) AS pay_sessions_28,
  CAST(d.day - max(e.day) AS INT) AS days_since_active
FROM d LEFT JOIN e ON e.user_id = d.user_id AND e.day < d.day GROUP BY d.user_id, d.day
"""

# Pairs of products that share a session's basket, and their lift.
PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT session_id, unnest(order_product_ids) AS product FROM ({NORMALIZE_ACTIONS_SQL}) t WHERE session_id IS NOT NULL
),
c AS (SELECT product, count(*) AS n FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS sessions
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.product < y.product GROUP BY ALL)
SELECT product_a, product_b, sessions,
  sessions * (SELECT count(DISTINCT session_id) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product = product_a JOIN c cb ON cb.product = product_b
"""


def coclick_components_sql(min_sessions: int = 50) -> str:
    """Categories with the smallest category that links of at least ``min_sessions`` common sessions lead to."""
    return f"""
WITH RECURSIVE c AS (
  SELECT DISTINCT session_id, click_category_id AS id FROM ({NORMALIZE_ACTIONS_SQL}) t
  WHERE session_id IS NOT NULL AND click_category_id IS NOT NULL
),
l AS (SELECT x.id AS a, y.id AS b FROM c x JOIN c y ON x.session_id = y.session_id AND x.id <> y.id
      GROUP BY ALL HAVING count(*) >= {min_sessions}),
r AS (SELECT DISTINCT id AS category_id, id AS reached FROM c UNION SELECT category_id, b FROM r JOIN l ON l.a = reached)
SELECT category_id, min(reached) AS component_id, count(*) AS size FROM r GROUP BY category_id
"""


CATEGORY_COCLICK_COMPONENTS_SQL = coclick_components_sql()

# Sessions, users and paying sessions for each choice of the four columns.
AUDIENCE_CUBE_SQL = f"""
WITH s AS (SELECT *, CAST(start_time AS DATE) AS day FROM ({JOIN_SESSION_USER_SQL}) j),
p AS (SELECT DISTINCT session_id, true AS pays FROM ({NORMALIZE_ACTIONS_SQL}) a WHERE pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
    CASE WHEN grouping(professional) = 0 THEN 'professional' END, CASE WHEN grouping(sex) = 0 THEN 'sex' END) AS breakdown,
  day, city, professional, sex, count(*) AS sessions, count(DISTINCT user_id) AS users, count(pays) AS pay_sessions
FROM s LEFT JOIN p USING (session_id) GROUP BY CUBE (day, city, professional, sex)
"""

# Orders without a later payment for the product by the same user.
UNPAID_ORDERS_SQL = f"""
WITH a AS (
  SELECT *, max(user_id) OVER (PARTITION BY session_id) AS owner FROM ({NORMALIZE_ACTIONS_SQL}) t WHERE session_id IS NOT NULL
),
o AS (SELECT DISTINCT owner, action_time, unnest(order_product_ids) AS product_id FROM a WHERE owner <> 0 AND action_time IS NOT NULL),
p AS (SELECT DISTINCT owner, action_time, unnest(pay_product_ids) AS product_id FROM a WHERE owner <> 0 AND action_time IS NOT NULL)
SELECT owner AS user_id, product_id, min(action_time) AS first_order, max(action_time) AS last_order, count(*) AS orders
FROM o WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.owner = o.owner AND p.product_id = o.product_id AND p.action_time >= o.action_time)
GROUP BY owner, product_id
"""

# A user's sessions, cut where more than half an hour passes without an action.
INFER_SESSIONS_SQL = f"""
WITH a AS (
  SELECT *, action_time - lag(action_time) OVER w AS pause FROM ({NORMALIZE_ACTIONS_SQL}) t
  WHERE action_time IS NOT NULL AND user_id <> 0 WINDOW w AS (PARTITION BY user_id ORDER BY action_time)
),
n AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER
        (PARTITION BY user_id ORDER BY action_time RANGE UNBOUNDED PRECEDING) AS number FROM a)
SELECT user_id, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS actions, count(DISTINCT session_id) AS given_sessions
FROM n GROUP BY user_id, number
"""
