"""Zone-less times as text, seconds and hours, the same under every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``.

    The interval of two zone-less times is exact; ``timestamp_diff`` would
    convert both through the session time zone and miscount across a clock change.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval second").cast("bigint")


def time_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less time in whole seconds."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def hour_of(c: Column | str) -> Column:
    """The zone-less time at the start of the hour."""
    return F.concat(F.substring(time_text(c), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
