"""One-pass estimates with mergeable sketches: bounded state per group, whatever the data size.

Each estimate is a Spark aggregate whose partial state (an HLL sketch, a
frequent-items sketch or a quantile summary) is built map-side and merged
after the shuffle, so a hot group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: about 0.8% relative standard error.
HLL_LG_K = 14
# Items a frequent-items sketch tracks; count errors stay near 3.5 / this share of all rows.
TOP_K_TRACKED = 10000
# Rank accuracy of the quantile summaries: rank error at most 1 / this share of a group.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K))


def approx_sessions_per_category(actions: DataFrame) -> DataFrame:
    """Per clicked category, the estimated number of distinct sessions that clicked it."""
    clicks = actions.where(F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull())
    return clicks.groupBy(F.col("click_category_id").alias("category_id")).agg(
        _distinct_estimate("session_id").alias("est_sessions")
    )


def approx_daily_active_users(actions: DataFrame) -> DataFrame:
    """Per readable stored day, the estimated number of distinct users other than null and 0."""
    active = actions.where(
        F.col("date").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != 0)
    )
    return active.groupBy("date").agg(_distinct_estimate("user_id").alias("est_users"))


def approx_visit_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Per start day: exact session count and the approximate median, 90th and 99th percentile duration.

    Each percentile is a duration that some session of the day has.
    """
    timed = sessions.where(F.col("visit_length").isNotNull())
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = timed.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q")
    )
    return per_day.select(
        "day",
        "sessions",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched keywords (exact text, repeats counted) with estimated counts.

    One frequent-items sketch is built per partition and merged; the final
    merge holds at most the tracked items, not the keyword vocabulary.
    """
    searches = actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    top = searches.agg(
        F.expr(f"approx_top_k(search_keyword, {int(k)}, {TOP_K_TRACKED})").alias("top")
    )
    return top.select(F.inline("top")).select(
        F.col("item").alias("keyword"), F.col("count").cast("bigint").alias("est_searches")
    )
