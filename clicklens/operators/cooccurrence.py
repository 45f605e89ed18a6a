"""What occurs together in sessions: exact pair counts, products ordered together, categories clicked together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.graph import connected_components, weighted_rank

#: A session with more items is cut, so that its pairs are counted by many tasks.
PIECE = 64


def pieces_of(items: str, piece: int = PIECE) -> Column:
    """A non-empty array column, cut into arrays of at most ``piece`` items."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / piece).cast("int")),
        lambda i: F.slice(items, i * piece + 1, F.lit(piece)),
    )


def pair_counts(sets: DataFrame, items: str, piece: int = PIECE) -> DataFrame:
    """``(a, b, sessions)`` for every pair a < b of items that share a set, with the number of such sets.

    ``items`` is an array column of distinct values. Each set is cut into
    pieces of at most ``piece`` items, and every two of its pieces form one row.
    Equal rows are counted before any pair is formed: that merges the many
    small sets that are alike, and spreads the piece pairs of one huge set over all tasks.
    """
    pieces = sets.select(F.array_sort(items).alias("sorted")).where(F.size("sorted") > 1).select(pieces_of("sorted", piece).alias("pieces"))
    left = pieces.select("pieces", F.posexplode("pieces").alias("place", "left"))
    rows = left.select("left", F.explode(F.slice("pieces", F.col("place") + 1, F.size("pieces"))).alias("right"))
    counted = rows.groupBy("left", "right").agg(F.count("*").alias("sets"))
    pairs = counted.select("sets", "right", F.explode("left").alias("a")).select("sets", "a", F.explode("right").alias("b"))
    return pairs.where("a < b").groupBy("a", "b").agg(F.sum("sets").alias("sessions"))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products ordered in the same session, and how much more often than chance (``lift``).

    A session's basket is the set of all products it ordered, in however many
    orders; sessions without one don't count. ``lift`` is the number of baskets with both, times
    all baskets, over the product of each one's baskets.
    """
    ordered = actions.where(F.col("session_id").isNotNull()).select("session_id", F.explode("order_product_ids").alias("product"))
    baskets = ordered.groupBy("session_id").agg(F.collect_set("product").alias("products"))
    holding = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))

    def of(product: str) -> DataFrame:
        return holding.select(F.col("product").alias(product), F.col("baskets").alias(f"with_{product}"))

    pairs = pair_counts(baskets, "products").join(of("a"), "a").join(of("b"), "b")
    total = baskets.select(F.count("*")).scalar()
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "sessions",
        (F.col("sessions") * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )


def coclick_graph(sessions: DataFrame, min_sessions: int) -> tuple[DataFrame, DataFrame]:
    """The clicked categories (``id``), and those clicked together in at least ``min_sessions`` sessions (a, b, sessions).

    A category in fewer sessions can't have such a link and is left out before pairs are counted.
    """
    clicks = sessions.select("session_id", F.explode("click_category_ids").alias("id"))
    reach = clicks.groupBy("id").agg(F.count("*").alias("sessions"))
    frequent = clicks.join(reach.where(F.col("sessions") >= min_sessions), "id", "left_semi")
    sets = frequent.groupBy("session_id").agg(F.collect_set("id").alias("ids"))
    return reach.select("id"), pair_counts(sets, "ids").where(F.col("sessions") >= min_sessions)


def category_coclick_components(sessions: DataFrame, min_sessions: int = 50) -> DataFrame:
    """Clusters of categories linked by being clicked together in at least ``min_sessions`` sessions.

    ``component_id`` is the smallest category of the cluster, ``size`` the
    number of its categories; an unlinked category is a cluster of its own.
    """
    nodes, links = coclick_graph(sessions, min_sessions)
    clusters = connected_components(nodes, links)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    return clusters.join(sizes, "component").select(F.col("id").alias("category_id"), F.col("component").alias("component_id"), "size")


def category_coclick_rank(sessions: DataFrame, min_sessions: int = 50) -> DataFrame:
    """Each category's centrality among those clicked together in at least ``min_sessions`` sessions; scores sum to 1."""
    nodes, links = coclick_graph(sessions, min_sessions)
    return weighted_rank(nodes, links, weight="sessions").select(F.col("id").alias("category_id"), "score")
