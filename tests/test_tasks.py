"""Parsing of request parameters and the lookup of one request."""

from __future__ import annotations

from datetime import date

import pytest

from clicklens.plans.tasks import get_task, latest_runnable_task_id, load_session_tasks
from clicklens.schemas import TASK_SCHEMA

# Made-up request parameters for the test, including broken and oddly quoted ones.
PARAMS = {
    1: '{"startDate": "2026-03-05", "endDate": "2026-03-25", "startAge": "12", "endAge": "50", "sex": "male"}',
    2: "{'startDate':'2026-03-05','endDate':'2026-03-25','sex':'male','startAge':'12','endAge':'50'}",
    3: '{"startAge": 20, "endAge": 35.5}',
    4: '{"startDate": "2026-03-03", "endDate": ',
    5: None,
    6: '{"keywords": "\\u624b\\u673a\\u58f3,caf\\u00e9 moka,", "cities": "", "sex": ""}',
    7: '{"categoryIds": " 17, 42 ,x", "professionals": "engineer,Engineer", "region": "north"}',
    8: "[1, 2]",
    9: "{}",
}


@pytest.fixture(scope="module")
def typed(spark):
    rows = [
        (i, f"t{i}", f"2026-04-0{i} 00:00:00", None, None, "session_analysis", "created", p)
        for i, p in PARAMS.items()
    ]
    return load_session_tasks(spark.createDataFrame(rows, TASK_SCHEMA))


def by_id(typed):
    return {r["task_id"]: r.asDict() for r in typed.collect()}


def test_valid_flags(typed):
    got = {k: v["valid"] for k, v in by_id(typed).items()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True, 7: True, 8: False, 9: True}


def test_values(typed):
    t = by_id(typed)
    assert t[1]["start_date"] == date(2026, 3, 5) and t[1]["end_age"] == 50 and t[1]["sex"] == "male"
    assert {k: v for k, v in t[2].items() if k != "task_id"} == {k: v for k, v in t[1].items() if k != "task_id"}
    assert t[3]["start_age"] == 20 and t[3]["end_age"] is None
    assert t[6]["keywords"] == ["手机壳", "café moka"] and t[6]["cities"] is None and t[6]["sex"] is None
    assert t[7]["category_ids"] == [17, 42] and t[7]["professionals"] == ["engineer", "Engineer"]
    assert all(t[4][k] is None for k in ("start_date", "end_date", "keywords"))


def test_get_task_errors(typed):
    with pytest.raises(KeyError):
        get_task(typed, 404)
    with pytest.raises(ValueError):
        get_task(typed, 4)
    assert get_task(typed, 7).category_ids == (17, 42)


def test_latest_runnable(spark):
    rows = [
        (1, "a", "2026-04-01 00:00:00", None, None, "session_analysis", "created", "{}"),
        (2, "b", "2026-04-03 00:00:00", None, None, "session_analysis", "created", "{broken"),
        (3, "c", "2026-04-02 00:00:00", None, None, "session_analysis", "created", "{}"),
        (4, "d", "2026-04-05 00:00:00", None, None, "page_conversion", "created", "{}"),
    ]
    assert latest_runnable_task_id(spark.createDataFrame(rows, TASK_SCHEMA)) == 3
