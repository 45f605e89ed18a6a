"""Row-level operators over the action log: typing, cleaning and defect reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.parsing import (
    WHOLE_NUMBER_PATTERN,
    blank_to_null,
    parse_action_time,
    parse_id_list,
    parse_log_date,
)
from clicklens.schemas import ACTION_COLUMNS, ID_LIST_COLUMNS

# Rows are counted in this many groups, by a hash of all their columns, to find rows with very many copies.
HASH_GROUPS = 10_000
# A group is crowded if it has more rows than this and more than ten times the average.
LEAST_CROWDED = 10_000


def normalize_actions(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Typed action rows, one per raw row, repeats kept.

    ``date`` and ``action_time`` are parsed (unreadable text becomes null), an
    empty keyword becomes null, and each comma id list becomes ``array<bigint>``
    with non-numeric items dropped. Ids, including 0, are left as they are.
    ``keys`` names leading columns to carry through unchanged.
    """
    return raw.select(
        *keys,
        parse_log_date("date").alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time("action_time").alias("action_time"),
        blank_to_null("search_keyword").alias("search_keyword"),
        F.col("click_category_id"),
        F.col("click_product_id"),
        *[parse_id_list(c).alias(c) for c in ID_LIST_COLUMNS],
    )


def date_range_condition(date_text: Column, start: date | str | None, end: date | str | None) -> Column:
    """Rows whose raw ``yyyy-MM-dd`` day lies in ``[start, end]``, given as dates or text; a missing bound is open.

    With both bounds missing every row passes, unreadable days included. Only
    canonical ``yyyy-MM-dd`` text parses, and for such text the string order is
    the date order, so the plain string comparison is added as well: Spark can
    push it into the parquet scan and skip row groups, while the parsed
    comparison keeps the result exact.
    """
    if start is None and end is None:
        return F.lit(True)
    start, end = (date.fromisoformat(d) if isinstance(d, str) else d for d in (start, end))
    parsed = parse_log_date(date_text)
    cond = parsed.isNotNull()
    if start is not None:
        cond = cond & (date_text >= F.lit(start.strftime("%Y-%m-%d"))) & (parsed >= F.lit(start))
    if end is not None:
        cond = cond & (date_text <= F.lit(end.strftime("%Y-%m-%d"))) & (parsed <= F.lit(end))
    return cond


def scan_actions_date_range(raw: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Raw action rows whose stored day lies in the inclusive range, before sessions are formed.

    The range tests the stored ``date`` column only: late rows count on their
    stored day, and a session that crosses a bound is cut short.
    """
    return raw.where(date_range_condition(F.col("date"), start, end))


def explode_category_events(actions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per category an action touches: ``(session_id, category_id, kind)``.

    A click gives one ``click`` row; every item of the order and payment lists
    gives an ``order`` or ``pay`` row, repeats inside a list included. ``keep``
    names further columns of ``actions`` to carry along (for example ``date``).
    """
    keep = keep or []
    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))),
    ).otherwise(F.array().cast("array<struct<category_id:bigint,kind:string>>"))

    def tagged(column: str, kind: str) -> Column:
        ids = F.coalesce(F.col(column), F.array().cast("array<bigint>"))
        return F.transform(ids, lambda x: F.struct(x.alias("category_id"), F.lit(kind).alias("kind")))

    events = F.concat(click, tagged("order_category_ids", "order"), tagged("pay_category_ids", "pay"))
    return actions.select("session_id", *keep, F.inline(events))


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw action row once, with its number of ``copies``; nulls compare equal.

    Few rows have a copy, so combining them before the shuffle would fill a task's
    memory with nearly all that it reads. They are dealt out by their values first,
    and a task holds one shuffle partition. Only a row with very many copies would
    burden the task it is dealt to: the log is counted in hash groups beforehand, and
    rows of crowded groups, a tenth of all groups at most, are combined before the shuffle.
    """
    rows = raw.select(*ACTION_COLUMNS)
    group = F.pmod(F.xxhash64(*ACTION_COLUMNS), F.lit(HASH_GROUPS))
    sizes = dict(rows.groupBy(group).count().collect())
    most = max(LEAST_CROWDED, 10 * sum(sizes.values()) / HASH_GROUPS)
    crowded = [g for g, size in sizes.items() if size > most]

    def counted(some: DataFrame) -> DataFrame:
        return some.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    if not crowded:
        return counted(rows.repartition(*ACTION_COLUMNS))
    others = rows.where(~group.isin(crowded)).repartition(*ACTION_COLUMNS)
    return counted(others).union(counted(rows.where(group.isin(crowded))))


def dedupe_actions(raw: DataFrame) -> DataFrame:
    """One row per distinct raw action row over all twelve columns; nulls compare equal."""
    return _distinct_rows(raw).select(*ACTION_COLUMNS)


def late_actions(actions: DataFrame) -> DataFrame:
    """Typed rows stored in a later day's partition than the day they happened, with the gap in days."""
    happened = F.to_date(F.col("action_time"))
    return actions.where(
        F.col("date").isNotNull() & F.col("action_time").isNotNull() & (F.col("date") > happened)
    ).select(
        "session_id",
        "user_id",
        "date",
        "action_time",
        F.datediff(F.col("date"), happened).cast("int").alias("days_late"),
    )


def _has_bad_item(column: str) -> Column:
    items = F.split(F.col(column), ",")
    return F.coalesce(F.exists(items, lambda x: ~F.trim(x).rlike(WHOLE_NUMBER_PATTERN)), F.lit(False))


def action_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw ``date`` text (null its own row): how many rows carry each kind of defect.

    Rows are first collapsed to distinct rows with their multiplicity; every defect
    is a function of the row and is counted with that multiplicity.
    """
    distinct_rows = _distinct_rows(raw)
    bad_time = parse_action_time("action_time").isNull()
    bad_list = F.lit(False)
    for column in ID_LIST_COLUMNS:
        bad_list = bad_list | _has_bad_item(column)
    flags = {
        "null_session": F.col("session_id").isNull(),
        "bad_time": bad_time,
        "null_user": F.col("user_id").isNull(),
        "zero_click": F.coalesce(F.col("click_category_id") == 0, F.lit(False)),
        "empty_keyword": F.coalesce(F.col("search_keyword") == "", F.lit(False)),
        "bad_list": bad_list,
    }
    copies = F.col("copies")
    return distinct_rows.groupBy("date").agg(
        F.sum(copies).alias("rows"),
        *[F.sum(F.when(flag, copies).otherwise(0)).alias(name) for name, flag in flags.items()],
        (F.sum(copies) - F.count(F.lit(1))).alias("repeats"),
    )


def hourly_activity_profile(actions: DataFrame) -> DataFrame:
    """Typed actions counted by hour of day and kind (search, click, order, pay, other)."""
    kind = (
        F.when(F.col("search_keyword").isNotNull(), "search")
        .when(F.col("click_category_id").isNotNull(), "click")
        .when(F.col("order_category_ids").isNotNull(), "order")
        .when(F.col("pay_category_ids").isNotNull(), "pay")
        .otherwise("other")
    )
    return (
        actions.where(F.col("action_time").isNotNull())
        .groupBy(F.hour("action_time").cast("int").alias("hour"), kind.alias("kind"))
        .agg(F.count(F.lit(1)).alias("actions"))
    )


__all__ = [
    "action_quality_report",
    "date_range_condition",
    "dedupe_actions",
    "explode_category_events",
    "hourly_activity_profile",
    "late_actions",
    "normalize_actions",
    "scan_actions_date_range",
]
