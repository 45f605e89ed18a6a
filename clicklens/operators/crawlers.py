"""Flags for sessions that look machine-made, so reports can run with and without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A session this long, this fast, is not someone browsing: 50 actions at one
# every three seconds or faster.
MIN_STEPS = 50
MIN_ACTIONS_PER_MINUTE = 20.0
# One account holding this share of all action rows is an automated account.
HEAVY_USER_SHARE = 0.05


def crawler_session_flags(
    actions: DataFrame,
    sessions: DataFrame,
    min_steps: int = MIN_STEPS,
    min_actions_per_minute: float = MIN_ACTIONS_PER_MINUTE,
    heavy_user_share: float = HEAVY_USER_SHARE,
) -> DataFrame:
    """Every session with its pace, its user's share of all rows and the crawler flags.

    ``long_and_fast``: at least ``min_steps`` actions at ``min_actions_per_minute``
    or more (a session with no valid duration counts as one second long).
    ``heavy_user``: the session's user (not null or 0) owns at least
    ``heavy_user_share`` of all action rows. ``is_crawler`` is either flag.
    The total is a scalar subquery; the per-user counts are one aggregation
    joined to the sessions by user id.
    """
    total = actions.select(F.count(F.lit(1))).scalar()
    per_user = (
        actions.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("user_actions"))
    )
    seconds = F.greatest(F.coalesce(F.col("visit_length"), F.lit(0)), F.lit(1))
    pace = (F.col("step_length") * F.lit(60.0) / seconds).alias("actions_per_minute")
    flagged = (
        sessions.join(per_user, "user_id", "left")
        .select(
            "session_id",
            "user_id",
            "step_length",
            "visit_length",
            pace,
            (F.coalesce(F.col("user_actions"), F.lit(0)) / total).alias("user_share"),
        )
        .withColumn(
            "long_and_fast",
            (F.col("step_length") >= min_steps) & (F.col("actions_per_minute") >= min_actions_per_minute),
        )
        .withColumn("heavy_user", F.col("user_share") >= heavy_user_share)
    )
    return flagged.withColumn("is_crawler", F.col("long_and_fast") | F.col("heavy_user"))
