"""Jobs that go over the sessions many times read the action log once and keep what they need of it."""

from __future__ import annotations

import pytest

from clicklens import jobs
from clicklens.schemas import ACTION_SCHEMA, USER_SCHEMA


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("log"))
    # Made up for the test: 40 users with one session each, who click three of seven categories; every third pays.
    rows = [
        ("2026-03-02", user, f"s{user}", 1, f"2026-03-02 10:00:0{step}", None, (user + step) % 7, 1, None, None, paid, paid)
        for user in range(1, 41)
        for step, paid in enumerate([None, None, "1" if user % 3 == 0 else None])
    ]
    users = [(user, f"u{user}", "n", 30, "nurse", "Rome", "male") for user in range(1, 41)]
    spark.createDataFrame(rows, ACTION_SCHEMA).write.parquet(f"{folder}/user_visit_action.parquet")
    spark.createDataFrame(users, USER_SCHEMA).write.parquet(f"{folder}/user_info.parquet")
    return folder


def test_affinity_reads_the_log_once(spark, base):
    recommended = jobs.user_category_affinity(spark, base)
    assert not [f for f in recommended.inputFiles() if "user_visit_action" in f]
    rows = recommended.collect()
    assert {r["user_id"] for r in rows} == set(range(1, 41))
    assert all(r["category_id"] not in {(r["user_id"] + step) % 7 for step in range(3)} for r in rows)


def test_propensity_reads_the_log_once(spark, base):
    scored = jobs.session_purchase_propensity(spark, base)
    assert not [f for f in scored.inputFiles() if "user_visit_action" in f]
    assert {r["session_id"]: r["label"] for r in scored.collect()} == {f"s{user}": int(user % 3 == 0) for user in range(1, 41)}


def test_inferred_sessions_come_from_their_stored_log(spark, base, tmp_path):
    found = jobs.infer_sessions(spark, base, output_dir=str(tmp_path))
    assert all("inferred_sessions" in f for f in found.inputFiles())
    assert {(r["user_id"], r["actions"], r["given_sessions"]) for r in found.collect()} == {(user, 3, 1) for user in range(1, 41)}
