"""Vector search against all inner products, with odd vectors."""

from __future__ import annotations

import math
import random

import pytest

from clicklens.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<double>, score int"


def expected(queries: list, rows: list, k: int) -> list[tuple]:
    def whole(v):
        usable = v is not None and all(x is not None and math.isfinite(x) for x in v)
        return [math.floor(1024 * x) for x in v] if usable else None

    out = []
    for i, v in ((i, whole(v)) for i, v, _ in queries):
        if i is None or v is None:
            continue
        scores = [(-sum(a * b for a, b in zip(v, u)), j) for j, u in ((j, whole(u)) for j, u, _ in rows)
                  if j is not None and u is not None and j != i]
        out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e3, 1e6])  # the largest products need more than 50 bits
def test_matches_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 300)  # several groups of queries
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, 0, 0.5, rng.uniform(-1, 1)]) * size for _ in range(3)], 0) for i in range(300)]
    rows += [(300, None, 0), (301, [], 0), (302, [1.0, None, 0.0], 0), (303, [math.nan, 1.0, 1.0], 0), (304, [size], 0),
             (305, [math.inf, 0.0, 0.0], 0), (None, [1.0, 1.0, 1.0], 0)]
    queries = [r for r in rows if r[0] is None or r[0] % 7 == 0 or r[0] > 299]
    got = vector_search.nearest(spark.createDataFrame([*queries, queries[0]], SCHEMA), spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == expected(queries, rows, 10)


def test_few_or_no_rows(spark):
    one, none = spark.createDataFrame([(5, [1.0], 0), (6, [2.0], 0)], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert sorted(map(tuple, vector_search.nearest(one, one).collect())) == [(5, 1, 6, 2097152), (6, 1, 5, 2097152)]
    assert vector_search.nearest(none, one).collect() == [] == vector_search.nearest(one, none).collect()
