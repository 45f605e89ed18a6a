"""Category and product scorecards, and the hottest categories and sessions built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.actions import explode_category_events
from clicklens.operators.ranking import top_k

def category_order() -> list:
    """Clicks, orders, payments, all descending, then ascending id: a total order."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


def kind_counts(events: DataFrame, key: str, keys: Sequence[str] = ()) -> DataFrame:
    """Click, order and pay counts per ``keys`` + ``key`` over ``(key, kind)`` event rows."""
    return events.groupBy(*keys, key).agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def category_scorecard(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Click, order and pay counts for every category touched by typed actions (per ``keys``).

    Repeated rows and repeats inside a list each count; a kind with no event
    gives 0. One aggregation over the exploded events: Spark pre-aggregates
    per category map-side, so a hot category never gathers its rows in one task.
    """
    events = explode_category_events(actions, keep=list(keys))
    return kind_counts(events, "category_id", keys).select(
        *keys, "category_id", "click_count", "order_count", "pay_count"
    )


def top_categories(scorecard: DataFrame, k: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` hottest categories (per ``keys``): by clicks, orders, payments, then ascending id."""
    ranked = top_k(scorecard, k, category_order(), partition=keys)
    return ranked.select(*keys, "rank", "category_id", "click_count", "order_count", "pay_count")


def category_daily_scorecard(actions: DataFrame) -> DataFrame:
    """Category scorecard per stored day; rows without a readable day are left out."""
    return category_scorecard(actions.where(F.col("date").isNotNull()), keys=["date"])


def category_conversion_funnel(scorecard: DataFrame) -> DataFrame:
    """Scorecard plus orders per click and payments per order (null when the divisor is 0)."""
    return scorecard.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.when(F.col("click_count") > 0, F.col("order_count") / F.col("click_count")).alias("order_per_click"),
        F.when(F.col("order_count") > 0, F.col("pay_count") / F.col("order_count")).alias("pay_per_order"),
    )


def session_category_clicks(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks per (category, session) over rows with a session and a clicked category."""
    return (
        actions.where(F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull())
        .groupBy(*keys, F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions(
    clicks: DataFrame,
    k: int = 10,
    categories: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per category, the ``k`` sessions that clicked it most (ties by ascending session id).

    ``categories`` restricts the result to those categories (per ``keys``); it
    is a top-k list, so it is broadcast to the semi-join. A listed category
    that no session clicked gives no rows.
    """
    if categories is not None:
        wanted = categories.select(*keys, "category_id").distinct()
        clicks = clicks.join(F.broadcast(wanted), [*keys, "category_id"], "left_semi")
    ranked = top_k(clicks, k, [F.col("click_count").desc(), F.col("session_id").asc()], partition=[*keys, "category_id"])
    return ranked.select(*keys, "category_id", "rank", "session_id", "click_count")


def category_session_reach(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per category: distinct sessions that clicked, ordered and paid for it, and distinct users.

    Events are first collapsed to one row per (category, session) with three
    flags, which removes every repeat before the join to the session owners.
    """
    events = explode_category_events(actions.where(F.col("session_id").isNotNull()))
    per_session = events.groupBy("category_id", "session_id").agg(
        F.max((F.col("kind") == "click").cast("int")).alias("clicked"),
        F.max((F.col("kind") == "order").cast("int")).alias("ordered"),
        F.max((F.col("kind") == "pay").cast("int")).alias("paid"),
    )
    owners = sessions.select("session_id", "user_id")
    with_user = per_session.join(owners, "session_id", "left")
    known_user = F.when(F.col("user_id") != 0, F.col("user_id"))
    return with_user.groupBy("category_id").agg(
        F.sum("clicked").cast("bigint").alias("click_sessions"),
        F.sum("ordered").cast("bigint").alias("order_sessions"),
        F.sum("paid").cast("bigint").alias("pay_sessions"),
        F.count_distinct(known_user).alias("users"),
    )


def product_scorecard(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts for every product touched by typed actions."""
    click = F.when(
        F.col("click_product_id").isNotNull(),
        F.array(F.struct(F.col("click_product_id").alias("product_id"), F.lit("click").alias("kind"))),
    ).otherwise(F.array().cast("array<struct<product_id:bigint,kind:string>>"))

    def tagged(column: str, kind: str):
        ids = F.coalesce(F.col(column), F.array().cast("array<bigint>"))
        return F.transform(ids, lambda x: F.struct(x.alias("product_id"), F.lit(kind).alias("kind")))

    events = actions.select(
        F.inline(F.concat(click, tagged("order_product_ids", "order"), tagged("pay_product_ids", "pay")))
    )
    return kind_counts(events, "product_id")


def top_products_per_category(actions: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """For each listed category, its ``k`` most clicked products (ties by ascending product id)."""
    clicks = (
        actions.where(F.col("click_category_id").isNotNull() & F.col("click_product_id").isNotNull())
        .select(F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id"))
        .join(F.broadcast(categories.select("category_id").distinct()), "category_id", "left_semi")
        .groupBy("category_id", "product_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    ranked = top_k(
        clicks, k, [F.col("click_count").desc(), F.col("product_id").asc()], partition=["category_id"]
    )
    return ranked.select("category_id", "rank", "product_id", "click_count")


def top_categories_by_city(actions: DataFrame, sessions_with_users: DataFrame, k: int = 10) -> DataFrame:
    """Per user city, the ``k`` hottest categories among the actions of its registered users.

    Events are pre-aggregated per (session, category) before the join to each
    session's city, so the join moves one row per pair instead of every action.
    """
    events = explode_category_events(actions.where(F.col("session_id").isNotNull()))
    per_session = kind_counts(events, "category_id", keys=["session_id"])
    cities = sessions_with_users.select("session_id", "city")
    per_city = (
        per_session.join(cities, "session_id", "inner")
        .groupBy("city", "category_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("pay_count").alias("pay_count"),
        )
    )
    return top_categories(per_city, k, keys=["city"])
