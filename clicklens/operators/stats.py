"""Session duration and depth statistics: bucket counts and rounded bucket shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.buckets import half_up_ratio, in_bucket
from clicklens.schemas import RATIO_COLUMNS, STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS

VISIT_COUNT_COLUMNS = [f"visit_length_{label}" for label, _, _ in VISIT_LENGTH_BUCKETS]
STEP_COUNT_COLUMNS = [f"step_length_{label}" for label, _, _ in STEP_LENGTH_BUCKETS]


def bucket_counts(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Session count and the count in each of the 15 buckets, per ``keys`` (one row when none).

    A session of 0 seconds or without a valid time counts in session_count
    but in no duration bucket. Without ``keys`` this is a global aggregate,
    which yields one row of zeros for an empty input.
    """
    visit = F.col("visit_length")
    step = F.col("step_length")
    aggs = [F.count(F.lit(1)).alias("session_count")]
    aggs += [
        F.count_if(in_bucket(visit, low, high)).alias(name)
        for name, (_, low, high) in zip(VISIT_COUNT_COLUMNS, VISIT_LENGTH_BUCKETS)
    ]
    aggs += [
        F.count_if(in_bucket(step, low, high)).alias(name)
        for name, (_, low, high) in zip(STEP_COUNT_COLUMNS, STEP_LENGTH_BUCKETS)
    ]
    grouped = sessions.groupBy(*keys) if keys else sessions
    return grouped.agg(*aggs)


def bucket_ratios(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Bucket counts turned into shares of session_count, rounded half up to two decimals."""
    n = F.col("session_count")
    ratios = [
        half_up_ratio(F.col(c), n).alias(r)
        for c, r in zip(VISIT_COUNT_COLUMNS + STEP_COUNT_COLUMNS, RATIO_COLUMNS)
    ]
    return counts.select(*keys, "session_count", *ratios)


def session_aggr_stat(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Session count and the 15 rounded bucket shares, per ``keys``."""
    return bucket_ratios(bucket_counts(sessions, keys), keys)


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Exactly 15 rows ``(measure, bucket, session_count)``, zeros included."""
    counts = bucket_counts(sessions)
    rows = [
        F.struct(F.lit("visit_length").alias("measure"), F.lit(label).alias("bucket"), F.col(c).alias("session_count"))
        for (label, _, _), c in zip(VISIT_LENGTH_BUCKETS, VISIT_COUNT_COLUMNS)
    ] + [
        F.struct(F.lit("step_length").alias("measure"), F.lit(label).alias("bucket"), F.col(c).alias("session_count"))
        for (label, _, _), c in zip(STEP_LENGTH_BUCKETS, STEP_COUNT_COLUMNS)
    ]
    return counts.select(F.inline(F.array(*rows)))


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Bucket shares per calendar day of session start; sessions without a start are left out."""
    dated = sessions.where(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    return session_aggr_stat(dated, keys=["day"])


def session_stats_by_city(sessions_with_users: DataFrame) -> DataFrame:
    """Bucket shares per exact user city text; a null city is its own group."""
    return session_aggr_stat(sessions_with_users, keys=["city"])
