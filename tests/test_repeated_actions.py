"""Repeated action rows are combined exactly, in little memory, whether few rows have copies or one has very many."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.operators import actions as act
from clicklens.schemas import ACTION_SCHEMA
from tests.conftest import spark_rows
from tests.test_plans import plan

OPERATORS = [act.dedupe_actions, act.action_quality_report]
NOTHING = (None,) * 12


def some_actions(spark, count: int):
    """Made up for the test: this many different clicks of one day, each logged twice."""
    ids = spark.range(2 * count).select((F.col("id") % count).alias("n"))
    known = {"date": F.lit("2026-03-02"), "user_id": F.col("n"), "action_time": F.lit("2026-03-02 9:00:00"), "session_id": F.lit("a")}
    return ids.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ACTION_SCHEMA.fields])


def first_shuffle_input(df) -> str:
    """The operators of the plan below its lowest shuffle, where a task's memory depends on the size of a file split."""
    tree = plan(df).split("\n\n")[0]
    return tree[tree.rindex("Exchange"):]


@pytest.mark.parametrize("operator", OPERATORS)
def test_rows_are_dealt_out_before_they_are_combined(spark, operator):
    assert "Aggregate" not in first_shuffle_input(operator(some_actions(spark, 100)))


@pytest.mark.parametrize("operator", OPERATORS)
def test_a_row_with_very_many_copies_is_combined_before_the_shuffle(spark, operator):
    # Made up for the test: a row without any value, logged 20,000 times.
    empty = spark.range(20_000).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ACTION_SCHEMA.fields])
    result = operator(some_actions(spark, 100).union(empty))
    assert "Aggregate" in first_shuffle_input(result)
    rows = spark_rows(result)
    if operator is act.dedupe_actions:
        assert len(rows) == len(set(rows)) == 101 and NOTHING in rows
    else:
        assert rows == sorted([("2026-03-02", 200, 0, 0, 0, 0, 0, 0, 100), (None, 20_000, 20_000, 20_000, 20_000, 0, 0, 0, 19_999)], key=repr)
