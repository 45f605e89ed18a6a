"""Sequences of categories that many sessions click in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANY_LENGTH = (1 << 31) - 1
_CLICK = "session_id is not null and action_time is not null and click_category_id is not null"


def session_click_paths(actions: DataFrame) -> DataFrame:
    """(session_id, clicks): the categories that each session clicked, by time and then id, equal neighbours merged.

    Rows are reduced to distinct seconds and categories before a session's
    clicks are put in one list, so its length is bounded by the time the session took.
    """
    clicks = actions.where(_CLICK).select("session_id", "action_time", "click_category_id").distinct()
    lists = clicks.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("action_time", "click_category_id"))).alias("moments"))
    categories = lists.select("session_id", F.col("moments.click_category_id").alias("all"))
    first_of_run = F.filter("all", lambda c, i: (i == 0) | (c != F.get("all", i - 1)))
    return categories.select("session_id", first_of_run.alias("clicks"))


def frequent_click_paths(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every path of two or more categories that at least ``min_share`` of the sessions with a click follow.

    A session follows a path if it clicks the path's categories in that order,
    whatever it clicks in between. Returns path, sessions and share. A log
    without clicks gives no rows.
    """
    sequences = session_click_paths(actions).select(F.transform("clicks", lambda c: F.array(c)).alias("sequence"))
    total = actions.where(_CLICK).select("session_id").distinct().count()
    if not total:
        return actions.sparkSession.createDataFrame([], "path array<bigint>, sessions bigint, share double")
    # The miner rounds the share to a number of sessions, so it gets a little less; the exact bound follows.
    miner = PrefixSpan(minSupport=max(min_share - 1e-9, 0.0), maxPatternLength=_ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") > 1)
    share = F.col("freq") / F.lit(total)
    return found.where(share >= min_share).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), share.alias("share"))
