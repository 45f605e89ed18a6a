"""What was known of a user before each day they were active, as input for models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Output column: (kind of item that it counts, days to look back).
COUNTS = {
    "sessions_7": ("session", 7),
    "sessions_28": ("session", 28),
    "categories_28": ("category", 28),
    "order_sessions_28": ("order session", 28),
    "pay_sessions_28": ("pay session", 28),
}


def user_daily_features(actions: DataFrame) -> DataFrame:
    """One row per user and day of activity, from the user's earlier days only.

    Counts are of distinct items (sessions, clicked categories, sessions with an
    order or payment) over the 7 or 28 days before the day;
    ``days_since_active`` is null on a user's first day. Days are those of the
    action times; rows without a time or a known user are left out.

    An item seen on one day counts from the next day on, until it is seen again
    or leaves the look-back. So each sighting adds 1 on one day and takes it
    back on another, and a running sum over a user's days gives every count:
    no set of items is held per user, however many actions a crawler makes.
    """
    ordered = F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull()
    paid = F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull()
    rows = actions.where(F.col("action_time").isNotNull() & (F.col("user_id") != 0)).withColumn("day", F.to_date("action_time"))
    items = {
        "session": F.col("session_id"),
        "category": F.col("click_category_id").cast("string"),
        "order session": F.when(ordered, F.col("session_id")),
        "pay session": F.when(paid, F.col("session_id")),
        "day": F.lit(""),
    }
    seen = (
        rows.select("user_id", "day", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("item")) for k, v in items.items()])))
        .where("item is not null")
        .distinct()
    )
    again = F.lead("day").over(Window.partitionBy("user_id", "kind", "item").orderBy("day"))
    changes = [F.struct(F.col("day"), F.lit("active").alias("count"), F.lit(1).alias("change"), (F.col("kind") == "day").alias("counts"))]
    for name, (kind, days) in COUNTS.items():
        last = F.least("again", F.date_add("day", days))
        for day, change in ((F.date_add("day", 1), 1), (F.date_add(last, 1), -1)):
            changes.append(F.struct(day.alias("day"), F.lit(name).alias("count"), F.lit(change).alias("change"), (F.col("kind") == kind).alias("counts")))
    per_day = (
        seen.withColumn("again", again)
        .select("user_id", F.inline(F.filter(F.array(*changes), lambda c: c["counts"])))
        .groupBy("user_id", "day")
        .agg(*[F.sum(F.when(F.col("count") == name, F.col("change"))).alias(name) for name in [*COUNTS, "active"]])
    )
    in_order = Window.partitionBy("user_id").orderBy("day")
    before = F.max(F.when(F.col("active") > 0, F.col("day"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return per_day.select(
        "user_id",
        "day",
        *[F.coalesce(F.sum(name).over(in_order), F.lit(0)).alias(name) for name in COUNTS],
        F.datediff("day", before).alias("days_since_active"),
        "active",
    ).where("active > 0").drop("active")
