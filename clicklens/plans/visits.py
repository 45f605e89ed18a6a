"""Two more reports on a request's cohort: moves from page to page, and the products each city clicks most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.ranking import top_k
from clicklens.plans.cohort import TaskCohorts


def task_page_conversion(tc: TaskCohorts) -> DataFrame:
    """Per request and page, how often its cohort's visits move on to each next page, or end there (null).

    A session's rows are ordered by time, then page; neighbours on one page are
    one visit. ``conversion`` is the share of all visits to ``from_page``.
    Repeated rows change nothing, so equal (session, time, page) rows are
    merged before the sessions are sorted.
    """
    steps = (
        tc.cohort_actions()
        .where(F.col("page_id").isNotNull() & F.col("action_time").isNotNull())
        .select("task_id", "session_id", "action_time", "page_id")
        .distinct()
    )
    in_order = Window.partitionBy("task_id", "session_id").orderBy("action_time", "page_id")
    following = steps.withColumn("to_page", F.lead("page_id").over(in_order))
    # The last row of each visit is the one that another page, or nothing, follows.
    visits = following.where(F.col("to_page").isNull() | (F.col("to_page") != F.col("page_id")))
    moves = visits.groupBy("task_id", F.col("page_id").alias("from_page"), "to_page").agg(F.count("*").alias("moves"))
    everyone = F.sum("moves").over(Window.partitionBy("task_id", "from_page"))
    return moves.withColumn("conversion", F.col("moves") / everyone)


def task_area_top_product(tc: TaskCohorts, k: int = 10) -> DataFrame:
    """Per request and city, the ``k`` products its cohort clicked most (ties: smaller id); sessions without a city form a group.

    Clicks are counted per session and product first, so that the join with the
    cohort and the count per city move no single clicks.
    """
    clicks = tc.typed.where(F.col("click_product_id").isNotNull() & F.col("session_id").isNotNull())
    per_session = clicks.groupBy("session_id", "date", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("n"))
    counts = tc.in_cohort(per_session, "city").groupBy("task_id", "city", "product_id").agg(F.sum("n").alias("click_count"))
    best = top_k(counts, k, [F.col("click_count").desc(), F.col("product_id").asc()], partition=["task_id", "city"])
    return best.select("task_id", "city", "rank", "product_id", "click_count")
