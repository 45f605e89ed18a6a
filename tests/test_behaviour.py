"""Hand-worked answers for what spans several actions: searches and orders, page moves, baskets, returning users, category links."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from clicklens import jobs
from clicklens.operators import cooccurrence, graph
from clicklens.operators.actions import normalize_actions
from clicklens.operators.features import user_daily_features
from clicklens.operators.keywords import search_terms
from clicklens.operators.paths import frequent_click_paths
from clicklens.operators.retention import user_retention
from clicklens.operators.search import search_conversion
from clicklens.plans.cohort import build_task_cohorts
from clicklens.plans.tasks import TaskParams
from clicklens.plans.visits import task_area_top_product, task_page_conversion
from clicklens.schemas import ACTION_SCHEMA, USER_SCHEMA
from tests.conftest import spark_rows

# All rows are made up for the tests.


def action(session, time, user=7, page=1, keyword=None, product=None, ordered=None, paid=None, day="2026-03-02"):
    return (day, user, session, page, time and f"{day} {time}", keyword, product, product, None, ordered, None, paid)


def typed(spark, rows):
    return normalize_actions(spark.createDataFrame([*rows, rows[0]], ACTION_SCHEMA))  # one row is logged twice


def test_orders_are_credited_to_the_last_search(spark):
    rows = [
        action("a", "9:00:00", ordered="1"),  # before any search
        action("a", "9:00:01", keyword="tea"),
        action("a", "9:00:05", keyword="cup"),
        action("a", "9:00:05", keyword="pot"),
        action("a", "9:00:05", ordered=""),  # an empty list is an order too
        action("a", "9:00:09", paid="1"),
        action("b", "9:00:00", keyword="tea"),
        action("b", "9:30:00", ordered="1"),
        action("c", None, ordered="1"),
        action("c", "9:00:00", keyword="Tea"),
    ]
    got = spark_rows(search_conversion(typed(spark, rows)))
    assert got == [("Tea", 1, 0, 0, 0.0), ("cup", 1, 1, 1, 1.0), ("pot", 1, 1, 1, 1.0), ("tea", 2, 1, 0, 0.5)]


def test_returning_users_count_on_the_day_it_happened(spark):
    late = ("2026-03-05", 7, "a", 1, "2026-03-04 23:59:59", None, None, None, None, None, None, None)
    rows = [action("a", "9:00:00"), late, action("b", "9:00:00", user=8), action("b", "9:00:00", user=0), action("b", "9:00:00", user=None)]
    assert spark_rows(user_retention(typed(spark, rows))) == [(date(2026, 3, 2), 0, 2, 1.0), (date(2026, 3, 2), 2, 1, 0.5)]


def test_sessions_from_pauses_feed_the_session_jobs(spark, tmp_path):
    rows = [action("a", "9:00:00"), action("b", "9:30:00"), action(None, "10:00:01"), action("a", "9:10:00", user=0), action("a", None)]
    spark.createDataFrame(rows, ACTION_SCHEMA).write.parquet(str(tmp_path / "in" / "user_visit_action.parquet"))
    got = spark_rows(jobs.infer_sessions(spark, str(tmp_path / "in"), output_dir=str(tmp_path)))
    assert sorted((start.hour, end.minute, n, given) for _, start, end, n, given in got) == [(9, 30, 2, 2), (10, 0, 1, 0)]
    again = jobs.session_rollup(spark, str(tmp_path / "inferred_sessions")).collect()
    assert sorted((r.step_length, r.visit_length) for r in again) == [(1, 0), (2, 1800)]


def test_features_know_earlier_days_only(spark):
    rows = [
        action("a", "9:00:00", product=1), action("a", "9:00:01", day="2026-03-03", product=1, ordered="1"),
        action("b", "9:00:00", day="2026-03-10", product=0), action(None, "9:00:00", day="2026-03-31", paid="1"),
        action("c", "9:00:00", day="2026-05-30", user=0), action("c", None, day="2026-05-30"), action("c", "9:00:00", day="2026-05-30"),
    ]
    got = [(day.month, day.day, *rest) for _, day, *rest in sorted(user_daily_features(typed(spark, rows)).collect())]
    assert got == [
        (3, 2, 0, 0, 0, 0, 0, None), (3, 3, 1, 1, 1, 0, 0, 1), (3, 10, 1, 1, 1, 1, 0, 7),
        (3, 31, 0, 2, 2, 1, 0, 21), (5, 30, 0, 0, 0, 0, 0, 60),
    ]


def test_spellings_of_a_term(spark):
    rows = [
        action("a", "9:00:00", keyword="Stra\u00dfe"), action("b", "9:00:00", keyword="STRASSE "), action("a", "9:00:01", keyword="STRASSE "),
        action("a", "9:00:00", keyword="caf\u00e9  bar"), action("b", "9:00:00", keyword="Cafe\u0301\tBar"), action("c", "9:00:00", keyword="cafe bar"),
        action(None, "9:00:00", keyword="CAFE BAR"), action("a", "9:00:00", keyword=" "), action("b", "9:00:00", keyword="\u3000"), action("b", "9:00:00", keyword=""),
    ]
    got = {keyword: rest for keyword, *rest in search_terms(typed(spark, rows)).collect()}
    assert got == {
        "Stra\u00dfe": ["STRASSE ", 1, 2], "STRASSE ": ["STRASSE ", 2, 2],
        "caf\u00e9  bar": ["Cafe\u0301\tBar", 1, 2], "Cafe\u0301\tBar": ["Cafe\u0301\tBar", 1, 2],
        "cafe bar": ["cafe bar", 1, 1], "CAFE BAR": ["cafe bar", 0, 1], " ": [" ", 1, 2], "\u3000": [" ", 1, 2],
    }


def test_click_paths_equal_all_subsequences(spark):
    rng, rows, followed = random.Random(5), [], Counter()
    for s in range(40):
        clicks = [rng.choice([0, 0, 1, 2, 3]) for _ in range(rng.randrange(7))]
        rows += [action(str(s), f"9:00:0{i}", product=c) for i, c in enumerate(clicks)]
        merged = [c for c, _ in itertools.groupby(clicks)]
        followed.update({p for n in range(1, 8) for p in itertools.combinations(merged, n)})
    total = len({r[2] for r in rows})
    rng.shuffle(rows)
    got = {tuple(path): (sessions, share) for path, sessions, share in frequent_click_paths(typed(spark, rows), 3 / total).collect()}
    assert got == {p: (n, n / total) for p, n in followed.items() if len(p) > 1 and n >= 3}
    assert any(len(set(p)) < len(p) for p in got)
    assert frequent_click_paths(typed(spark, [action("a", "9:00:00")])).count() == 0


@pytest.fixture(scope="module")
def cohort(spark):
    rows = [
        action("a", "9:00:00", page=1), action("a", "9:00:01", page=1, product=5), action("a", "9:00:01", page=2, product=5),
        action("a", "9:00:02", page=1, product=4), action("b", "9:00:00", page=1, user=8, product=0), action("b", "9:00:09", page=None, user=8),
        action("x", "9:00:00", page=9, user=99, product=5),
    ]
    users = [(7, "u", "U", 30, "clerk", "Rome", "male"), (8, "v", "V", 30, "clerk", None, "male")]
    return build_task_cohorts(spark, spark.createDataFrame([*rows, rows[0]], ACTION_SCHEMA), spark.createDataFrame(users, USER_SCHEMA), [TaskParams(task_id=1)])


def test_page_moves(cohort):
    assert spark_rows(task_page_conversion(cohort)) == [(1, 1, 2, 1, 0.333333333), (1, 1, None, 2, 0.666666667), (1, 2, 1, 1, 1.0)]


def test_products_of_a_city(cohort):
    assert spark_rows(task_area_top_product(cohort, 1)) == [(1, "Rome", 1, 5, 2), (1, None, 1, 0, 1)]
    assert task_area_top_product(cohort).count() == 3


def test_one_huge_basket_is_counted_exactly(spark):
    n = 300
    rows = [action("huge", "9:00:00", ordered=",".join(map(str, range(i, i + 50)))) for i in range(0, n, 50)]
    rows += [action("small", "9:00:00", ordered="3, 3,299"), action("small", "9:00:01", ordered="7"), action(None, "9:00:00", ordered="1,2")]
    got = {(r.product_a, r.product_b): (r.sessions, r.lift) for r in cooccurrence.products_ordered_together(typed(spark, rows)).collect()}
    small = {3, 7, 299}
    assert len(got) == n * (n - 1) // 2
    for (a, b), (sessions, lift) in got.items():
        both, single = a in small and b in small, (1 + (a in small)) * (1 + (b in small))
        assert (sessions, lift) == (1 + both, (1 + both) * 2 / single)


def test_a_chain_ends_in_one_component(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (4, 5), (5, 5)]
    nodes = spark.createDataFrame([(i,) for i in [*range(10, 61), 3, 4, 5, 99]], "id bigint")
    got = dict(map(tuple, graph.connected_components(nodes, spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 10 for i in range(10, 61)} | {3: 3, 4: 3, 5: 3, 99: 99}


@pytest.mark.parametrize("links", [[(1, 2, 5), (2, 3, 1), (3, 4, 7), (6, 7, 2)], []])
def test_rank_solves_its_equation(spark, links):
    ids = [1, 2, 3, 4, 5, 6, 7, 8]
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = dict(map(tuple, graph.weighted_rank(nodes, spark.createDataFrame(links, "a bigint, b bigint, w bigint"), "w").collect()))
    w = np.zeros((8, 8))
    for a, b, n in links:
        w[a - 1, b - 1] = w[b - 1, a - 1] = n
    out = w.sum(axis=0)
    walk = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / 8)
    expected = np.linalg.solve(np.eye(8) - 0.85 * walk, np.full(8, 0.15 / 8))
    assert np.allclose([got[i] for i in ids], expected, atol=1e-10) and abs(sum(got.values()) - 1) < 1e-9
