"""Parsing of raw text, bucket edges and the rounding of shares."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clicklens.functions.buckets import bucket_label, half_up_ratio
from clicklens.functions.hashing import hash_fraction
from clicklens.functions.parsing import parse_action_time, parse_id_list, parse_log_date
from clicklens.operators.stats import session_length_histogram
from clicklens.schemas import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_action_time(spark):
    got = one_col(
        spark,
        ["2026-03-02 0:20:48", "2026-03-02 05:20:48", "2026-03-02 25:20:48", "2026-03-02T5:20:48Z", "", "not_a_time", None, "2026-02-30 1:00:00", "2026-3-02 1:00:00"],
        parse_action_time,
    )
    assert got == [
        datetime(2026, 3, 2, 0, 20, 48),
        datetime(2026, 3, 2, 5, 20, 48),
        None, None, None, None, None, None, None,
    ]


def test_log_date(spark):
    got = one_col(spark, ["2026-03-02", "2026-3-02", "", None, "2026-02-30"], parse_log_date)
    assert [str(v) if v else None for v in got] == ["2026-03-02", None, None, None, None]


def test_id_lists(spark):
    got = one_col(
        spark,
        ["932,", "1048, 726", "932,n/a", "", None, "5,5", " 17, 42 ,x", "99999999999999999999,3", "+4,-2"],
        parse_id_list,
    )
    assert got == [[932], [1048, 726], [932], [], None, [5, 5], [17, 42], [3], [4, -2]]


@pytest.mark.parametrize("c, n, expected", [(1, 8, 0.13), (3, 200, 0.02), (29, 200, 0.15), (0, 0, 0.0), (1, 3, 0.33), (2, 3, 0.67), (5, 5, 1.0)])
def test_half_up_ratio(spark, c, n, expected):
    df = spark.createDataFrame([(c, n)], "c long, n long")
    assert df.select(half_up_ratio(F.col("c"), F.col("n"))).first()[0] == expected


def test_bucket_edges(spark):
    durations = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    expected = [None, "1s_3s", "1s_3s", "4s_6s", "4s_6s", "7s_9s", "7s_9s", "10s_30s", "10s_30s", "30s_60s", "30s_60s",
                "1m_3m", "1m_3m", "3m_10m", "3m_10m", "10m_30m", "10m_30m", "30m"]
    assert one_col(spark, durations, lambda c: bucket_label(c, VISIT_LENGTH_BUCKETS), "long") == expected
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    expected = ["1_3", "1_3", "4_6", "4_6", "7_9", "7_9", "10_30", "10_30", "30_60", "30_60", "60"]
    assert one_col(spark, steps, lambda c: bucket_label(c, STEP_LENGTH_BUCKETS), "long") == expected


def test_histogram_law_and_zero_rows(spark):
    sessions = spark.createDataFrame(
        [(0, 1), (None, 2), (5, 4), (5000, 70), (45, 31)], "visit_length long, step_length long"
    )
    rows = {(r["measure"], r["bucket"]): r["session_count"] for r in session_length_histogram(sessions).collect()}
    assert len(rows) == 15
    assert sum(v for (m, _), v in rows.items() if m == "step_length") == 5
    assert sum(v for (m, _), v in rows.items() if m == "visit_length") == 3
    assert rows[("visit_length", "4s_6s")] == 1 and rows[("visit_length", "7s_9s")] == 0
    empty = spark.createDataFrame([], "visit_length long, step_length long")
    assert [r["session_count"] for r in session_length_histogram(empty).collect()] == [0] * 15


def test_hash_fraction_matches_python(spark):
    import hashlib

    ids = ["a", "session-1", "é", "76163033d503e35296804fb891d1b742"]
    got = one_col(spark, ids, lambda c: hash_fraction("42", c))
    want = [int(hashlib.md5(f"42:{s}".encode()).hexdigest()[:8], 16) / 2**32 for s in ids]
    assert got == pytest.approx(want, abs=0)
