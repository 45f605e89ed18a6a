"""Graph algorithms on tables of nodes and links, as joins and aggregations.

Both iterate. Their intermediate tables are checkpointed in the shared folder
that ``spark.checkpoint.dir`` names, so plans stay short and a lost executor costs
only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import checkpoint_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component)`` of every node: the smallest id that links lead to, its own if it has none.

    ``links`` holds undirected links between ``a`` and ``b``. Each round ties
    the greater neighbours of every node, then the smaller ones, to the
    smallest neighbour, until every node is tied to its component's smallest
    alone. Rounds grow with the logarithm of the longest chain, and a hub's
    links are spread by Spark's aggregation.
    """
    checkpoint_dir(links.sparkSession)
    # Each link once, from the greater to the smaller id.
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        tied = large.join(least, "a")
        small = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least).where("a != b").distinct()
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    return nodes.select("id").join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))


def weighted_rank(
    nodes: DataFrame, links: DataFrame, weight: str, damping: float = 0.85, tolerance: float = 1e-12, steps: int = 5
) -> DataFrame:
    """``(id, score)``: how often a walk over the links stands at each node; scores sum to 1.

    The walk follows a link in proportion to its weight with probability
    ``damping``, and jumps to any node otherwise and from nodes without links.
    It starts from each node's share of all weight, which is near the result,
    and is repeated, ``steps`` at a time, until all scores together change by less than ``tolerance``.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b", weight).union(links.select("b", "a", weight)).toDF("source", "id", "w")
    total = both.groupBy(F.col("source").alias("id")).agg(F.sum("w").alias("total"))
    nodes = nodes.select("id").join(total, "id", "left").checkpoint()
    n, everything = nodes.agg(F.count("*"), F.sum("total")).first()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("score"))
    shares = both.join(total.withColumnRenamed("id", "source"), "source").select(
        "source", "id", (F.col("w") / F.col("total")).alias("share")).checkpoint()
    linked = nodes.where("total is not null").select("id")
    # By symmetry all unlinked nodes share one score, so their sum follows from it.
    unlinked = n - linked.count()
    lone = 1 / n / (1 - damping * unlinked / n) * (1 - damping) if unlinked else 0.0
    base = (1 - damping) / n + damping * unlinked * lone / n
    mass = 1 - unlinked * lone
    scores = nodes.where("total is not null").select("id", (F.col("total") * mass / (everything or 1)).alias("score"))
    while everything:
        for _ in range(steps):
            previous = scores
            received = shares.join(scores.withColumnRenamed("id", "source"), "source").groupBy("id").agg(
                (base + damping * F.sum(F.col("share") * F.col("score"))).alias("score"))
            scores = received
        change = scores.join(previous.withColumnRenamed("score", "before"), "id")
        scores = change.checkpoint()
        if scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] < tolerance:
            break
        scores = scores.select("id", "score")
    return nodes.select("id").join(scores.select("id", "score"), "id", "left").select("id", F.coalesce("score", F.lit(lone)).alias("score"))
