"""Top-k helpers that keep Spark's bounded top-k physical operators in play.

A global top-k becomes ``TakeOrderedAndProject``: every task keeps its best k
rows and only those reach the final merge. A per-group top-k with a literal
bound becomes ``WindowGroupLimit``, applied before and after the shuffle, so a
hot group ships at most k rows per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    partition: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition`` group), numbered 1..k in ``rank_col``.

    ``order`` must be total (end it with a key) so ties never extend the list
    and the result does not depend on the data layout.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = list(order)
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))
    best = df.orderBy(*order).limit(k)
    # Numbering k rows needs one partition, and k is bounded by the caller.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
