"""Stratified, seeded session sampling: hourly counts, quotas and the draw itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.hashing import seeded_md5


def with_start_hour(sessions: DataFrame) -> DataFrame:
    """Sessions with a valid start, plus the calendar ``day`` and ``hour`` of that start."""
    return (
        sessions.where(F.col("start_time").isNotNull())
        .withColumn("day", F.to_date("start_time"))
        .withColumn("hour", F.hour("start_time").cast("int"))
    )


def sessions_per_hour(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sessions counted by (``keys``, day, hour) of their start; sessions without a valid time are left out."""
    return (
        with_start_hour(sessions)
        .groupBy(*keys, "day", "hour")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def hourly_sample_quota(per_hour: DataFrame, n: int = 100, keys: Sequence[str] = ()) -> DataFrame:
    """How many sessions to draw in each (day, hour): ``n`` split evenly over days, then by hour share.

    ``per_day = n div D`` over the D days with sessions, and
    ``quota = least(c, floor(c / day_total * per_day))`` in double precision,
    in that order. Remainders are dropped, so quotas may sum below ``n``.
    The input has at most 24 rows per day (per ``keys``), so the windows
    below work on a table whose size is bounded by the calendar.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    day = Window.partitionBy(*keys, "day")
    c = F.col("session_count")
    days = F.size(F.collect_set("day").over(group))
    with_totals = per_hour.withColumn("day_total", F.sum(c).over(day)).withColumn(
        "per_day", F.floor(F.lit(n) / days)
    )
    quota = F.least(c, F.floor(c / F.col("day_total") * F.col("per_day")))
    return with_totals.select(*keys, "day", "hour", "session_count", quota.cast("bigint").alias("quota"))


def stratified_session_sample(
    sessions: DataFrame,
    quotas: DataFrame,
    n: int = 100,
    seed: str = "42",
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Exactly ``quota`` sessions per (day, hour), the first by seeded MD5 order (ties by id).

    Quotas of one sample sum to at most ``n``, so at most ``n`` hours have any:
    these are broadcast, and only their sessions are ranked. The ranking is
    also cut at the literal ``n``: Spark then keeps at most ``n`` sessions per hour in every map task
    before the shuffle. ``carry`` names session columns to keep in the output.
    """
    wanted = quotas.where(F.col("quota") > 0).select(*keys, "day", "hour", "quota")
    hourly = with_start_hour(sessions).join(F.broadcast(wanted), [*keys, "day", "hour"]).withColumn(
        "hash_order", seeded_md5(seed, F.col("session_id")))
    w = Window.partitionBy(*keys, "day", "hour").orderBy("hash_order", "session_id")
    ranked = hourly.withColumn("draw", F.row_number().over(w)).where(F.col("draw") <= F.lit(n))
    drawn = ranked.where(F.col("draw") <= F.col("quota"))
    return drawn.select(*keys, "session_id", "start_time", "day", "hour", *carry)
