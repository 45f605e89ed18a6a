"""Fixed schemas of the three source tables and the bucket definitions of the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw action log: one row per search, click, order or payment. Every column is nullable.
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
    ]
)

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]

# The four comma-separated id lists of an action row.
ID_LIST_COLUMNS = [
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
]

# User dimension.
USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]

# Analysis requests; task_param holds a JSON object of optional filter settings.
TASK_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("finish_time", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_param", T.StringType()),
    ]
)

# Columns of a session summary, in output order.
SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
    "search_keywords",
    "click_category_ids",
]

USER_ATTRIBUTE_COLUMNS = ["age", "professional", "city", "sex"]

# Session duration buckets: (label, lowest second, highest second or None for open-ended).
# A session of zero seconds (or without a valid time) falls in none of them.
VISIT_LENGTH_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Session step-count buckets: (label, lowest step count, highest or None for open-ended).
STEP_LENGTH_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

# Ratio columns of the bucket statistics, in output order.
RATIO_COLUMNS = [f"visit_length_{label}_ratio" for label, _, _ in VISIT_LENGTH_BUCKETS] + [
    f"step_length_{label}_ratio" for label, _, _ in STEP_LENGTH_BUCKETS
]

# Task type whose requests the session jobs run.
SESSION_TASK_TYPE = "session_analysis"

# Formats of the raw text columns.
DATE_FORMAT = "yyyy-MM-dd"
TIME_OUTPUT_FORMAT = "yyyy-MM-dd HH:mm:ss"
