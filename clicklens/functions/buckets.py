"""Bucketing of session duration and depth, and the rounding of bucket shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_bucket(value: Column, low: int, high: int | None) -> Column:
    """True when ``low <= value <= high`` (``high`` None means open-ended); null stays null."""
    cond = value >= F.lit(low)
    if high is not None:
        cond = cond & (value <= F.lit(high))
    return cond


def bucket_label(value: Column, buckets: list[tuple[str, int, int | None]]) -> Column:
    """The label of the bucket holding ``value``, null when it falls in none."""
    expr = None
    for label, low, high in buckets:
        cond = in_bucket(value, low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def half_up_ratio(count: Column, total: Column) -> Column:
    """``count / total`` rounded half up to two decimals, as in exact arithmetic.

    ``floor((200 c + n) / 2n) / 100`` rounds the exact fraction, so 29/200 gives
    0.15 where rounding the nearest double would give 0.14. The quotient is at
    most about 100, so the double division is exact enough for any 64-bit count.
    Zero when the total is 0.
    """
    c = count.cast("bigint")
    n = total.cast("bigint")
    hundredths = F.floor((F.lit(200) * c + n) / (F.lit(2) * n))
    return F.when(n > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))
