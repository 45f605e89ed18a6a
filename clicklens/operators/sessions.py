"""Session-level operators: the rollup of actions into sessions and what builds on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.hashing import hash_fraction
from clicklens.functions.times import seconds_between
from clicklens.schemas import SESSION_COLUMNS, USER_ATTRIBUTE_COLUMNS, USER_COLUMNS


def session_rollup(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One summary row per non-null ``session_id`` of typed actions (per ``keys`` + session).

    user_id is the largest user id seen (0 marks an anonymous start), the
    times are the earliest and latest valid action times, visit_length the
    whole seconds between them, step_length the row count (repeats and rows
    with bad times included), and the two lists are sorted distinct sets.

    It is one hash aggregation: Spark combines rows map-side before the
    shuffle on the session key, so a very long session costs one partial row
    per input partition rather than one task holding all of its rows.
    """
    keys = list(keys)
    rolled = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy(*keys, "session_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
            F.sort_array(F.collect_set("search_keyword")).alias("search_keywords"),
            F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
        )
    )
    return rolled.select(
        *keys,
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("visit_length"),
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def dedupe_users(users: DataFrame) -> DataFrame:
    """One row per user_id; rows sharing an id are exact copies, so any one is kept."""
    return users.select(*USER_COLUMNS).dropDuplicates(["user_id"])


def join_session_user(sessions: DataFrame, users: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sessions of registered users with the user's age, profession, city and sex.

    Sessions whose user is null, 0 or not registered are dropped (inner join).
    The dimension is deduplicated first, so no session is multiplied. Neither
    side has a proven size bound, so the join strategy is left to adaptive
    execution, which also splits a partition skewed by one heavy user.
    """
    dim = dedupe_users(users).select("user_id", *USER_ATTRIBUTE_COLUMNS)
    joined = sessions.where(F.col("user_id") != 0).join(dim, "user_id", "inner")
    return joined.select(*keys, *SESSION_COLUMNS, *USER_ATTRIBUTE_COLUMNS)


def orphan_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions that no user-filtered report can see: user null or 0, or not registered."""
    registered = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    anonymous = sessions.where(F.col("user_id").isNull() | (F.col("user_id") == 0)).withColumn(
        "reason", F.lit("no_user")
    )
    unknown = (
        sessions.where(F.col("user_id") != 0)
        .join(registered, "user_id", "left_anti")
        .withColumn("reason", F.lit("unknown_user"))
    )
    cols = ["session_id", "user_id", "start_time", "step_length", "reason"]
    return anonymous.select(*cols).unionByName(unknown.select(*cols))


def user_session_summary(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user id: sessions, steps, seconds, first start, last end, and registration."""
    registered = (
        users.select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    per_user = (
        sessions.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("step_length").alias("steps"),
            F.coalesce(F.sum("visit_length"), F.lit(0)).cast("bigint").alias("seconds"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
    )
    return per_user.join(registered, "user_id", "left").select(
        "user_id",
        "sessions",
        "steps",
        "seconds",
        "first_start",
        "last_end",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def session_hash_sample(sessions: DataFrame, fraction: float = 0.01, seed: str = "42") -> DataFrame:
    """Sessions whose seeded hash falls below ``fraction``: a reproducible, layout-free subset.

    The choice is a pure function of the session id, so it needs no shuffle and
    picks the same sessions however the data is partitioned.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return sessions.where(hash_fraction(seed, F.col("session_id")) < F.lit(float(fraction)))


def hourly_session_starts(sessions: DataFrame) -> DataFrame:
    """All sessions counted by the day and hour of their start."""
    return (
        sessions.where(F.col("start_time").isNotNull())
        .groupBy(
            F.to_date("start_time").alias("day"),
            F.hour("start_time").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


# Columns of a per-(session, day) partial rollup, mergeable into a full rollup.
PARTIAL_COLUMNS = ["user_id", "start_time", "end_time", "step_length", "search_keywords", "click_category_ids"]


def session_day_partials(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Partial rollups per (session, stored day): the rollup's pieces before the duration.

    Sessions are cut only at day bounds (by the stored ``date``), so the
    rollup of any set of days is the merge of these partials; a day that
    cannot be read is a partial of its own with a null ``date``.
    """
    keys = list(keys)
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy(*keys, "session_id", "date")
        .agg(
            F.max("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
            F.sort_array(F.collect_set("search_keyword")).alias("search_keywords"),
            F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
        )
    )


def merge_session_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge partial rollups into one session row per ``keys`` + session_id.

    Times widen, steps add up, user ids take the largest, the two sets unite.
    """
    keys = list(keys)
    merged = partials.groupBy(*keys, "session_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").cast("bigint").alias("step_length"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("search_keywords")))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("click_category_ids")))).alias("click_category_ids"),
    )
    return merged.select(
        *keys,
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("visit_length"),
        "step_length",
        "search_keywords",
        "click_category_ids",
    )
