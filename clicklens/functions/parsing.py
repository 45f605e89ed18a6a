"""Parsing of the raw action columns into typed values, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.schemas import DATE_FORMAT

# A raw action time: day, one- or two-digit hour, minutes and whole seconds.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
# A list item that counts as a whole number once surrounding spaces are stripped.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (including null) to null."""
    return F.try_to_date(_col(c), DATE_FORMAT)


def parse_action_time(c: Column | str) -> Column:
    """``yyyy-MM-dd H:mm:ss`` text to a zone-less timestamp, else null.

    The pattern check rejects ISO text with ``T``/``Z``, free text and empty
    strings; the cast rejects impossible values such as hour 25. Neither step
    depends on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ACTION_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_id_list(c: Column | str) -> Column:
    """Comma-separated ids to ``array<bigint>``.

    Null stays null. Items are stripped of spaces; items that are not whole
    numbers (``n/a``, the empty tail of a trailing comma, ids beyond 64 bits)
    are dropped; order and repeats are kept. An empty text gives an empty array.
    """
    c = _col(c)
    items = F.transform(
        F.split(c, ","),
        lambda x: F.when(F.trim(x).rlike(WHOLE_NUMBER_PATTERN), F.trim(x).try_cast("bigint")),
    )
    return F.when(c.isNotNull(), F.filter(items, lambda x: x.isNotNull()))


def split_text_list(c: Column | str) -> Column:
    """Comma list of text items, empty items dropped, others kept exactly; null when none remain."""
    c = _col(c)
    items = F.filter(F.split(c, ","), lambda x: x != F.lit(""))
    return F.when(F.size(items) > 0, items)


def blank_to_null(c: Column | str) -> Column:
    """The empty string to null; every other value unchanged."""
    return F.nullif(_col(c), F.lit(""))


def join_ids(c: Column | str) -> Column:
    """An id or text array back to comma text: no spaces or trailing comma, '' when empty."""
    return F.array_join(_col(c).cast("array<string>"), ",")
