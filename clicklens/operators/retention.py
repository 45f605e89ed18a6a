"""Returning users, by the day they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_retention(actions: DataFrame) -> DataFrame:
    """For the users first seen on each day, how many are active on each later day, and their share.

    A user (neither null nor 0) is active on the days of their action times;
    the stored date plays no part, so a late row counts on the day it happened.
    ``days_after`` 0 counts everyone first seen that day.
    """
    active = (
        actions.where(F.col("action_time").isNotNull() & (F.col("user_id") != 0))
        .select("user_id", F.to_date("action_time").alias("day"))
        .distinct()
    )
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_after")).agg(F.count("*").alias("users"))
    # One row per day and later day from here on.
    newcomers = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("rate", F.col("users") / newcomers)
