"""What searches lead to: orders and payments credited to the last search before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def search_conversion(actions: DataFrame) -> DataFrame:
    """Per searched keyword: its sessions, and those with an order or a payment credited to it.

    An order or payment is credited to what its session searched last, at or
    before the same second; several keywords of that second are all credited.
    Keywords compare exactly. ``order_rate`` is the share of the keyword's
    sessions with a credited order.

    A session's rows are first reduced to one per second and keyword, which
    Spark combines before the shuffle, so the window over a crawler's session
    holds seconds rather than actions.
    """
    ordered = F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull()
    paid = F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull()
    moments = (
        actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())
        .groupBy("session_id", "action_time", F.col("search_keyword").alias("keyword"))
        .agg(F.max(ordered).alias("ordered"), F.max(paid).alias("paid"))
    )
    # All rows of one second are peers in this frame, so a search counts for the orders of its own second.
    so_far = Window.partitionBy("session_id").orderBy("action_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    searched = F.when(F.col("keyword").isNotNull(), F.col("action_time"))
    following = Window.partitionBy("session_id", "last_search")
    credited = moments.withColumn("last_search", F.max(searched).over(so_far)).select(
        "session_id",
        "keyword",
        F.max("ordered").over(following).alias("ordered"),
        F.max("paid").over(following).alias("paid"),
    )
    per_session = credited.where(F.col("keyword").isNotNull()).groupBy("keyword", "session_id").agg(
        F.max("ordered").cast("int").alias("ordered"), F.max("paid").cast("int").alias("paid")
    )
    return per_session.groupBy("keyword").agg(
        F.count("*").alias("sessions"),
        F.sum("ordered").alias("order_sessions"),
        F.sum("paid").alias("pay_sessions"),
        (F.sum("ordered") / F.count("*")).alias("order_rate"),
    )
