"""Crawler flags on a hand-built log."""

from __future__ import annotations

from datetime import datetime, timedelta

from clicklens.operators.actions import normalize_actions
from clicklens.operators.crawlers import crawler_session_flags
from clicklens.operators.sessions import session_rollup
from clicklens.schemas import ACTION_SCHEMA


def row(session, user, t):
    text = t.strftime("%Y-%m-%d ") + str(t.hour) + t.strftime(":%M:%S")
    return (t.strftime("%Y-%m-%d"), user, session, 1, text, None, 7, 70, None, None, None, None)


def test_flags(spark):
    start = datetime(2026, 3, 2, 10, 0, 0)
    rows = []
    # Made-up traffic: a scripted session of 60 clicks one second apart.
    rows += [row("bot", 9, start + timedelta(seconds=i)) for i in range(60)]
    # A person: 5 actions over four minutes, and a second short visit.
    rows += [row("human", 1, start + timedelta(minutes=i)) for i in range(5)]
    rows += [row("human2", 1, start + timedelta(hours=2))]
    # 70 slow single-action sessions of one account: over half of all rows, no fast session.
    rows += [row(f"heavy{i}", 5, start + timedelta(hours=3, minutes=i)) for i in range(70)]
    # Anonymous and broken rows still get a session row and no heavy-user flag.
    rows += [("2026-03-02", 0, "anon", 1, "not_a_time", None, None, None, None, None, None, None)]
    actions = normalize_actions(spark.createDataFrame(rows, ACTION_SCHEMA))
    got = {r["session_id"]: r for r in crawler_session_flags(actions, session_rollup(actions), heavy_user_share=0.5).collect()}
    assert got["bot"]["long_and_fast"] and got["bot"]["is_crawler"] and not got["bot"]["heavy_user"]
    assert not got["human"]["is_crawler"] and not got["human2"]["is_crawler"]
    assert got["heavy3"]["heavy_user"] and got["heavy3"]["is_crawler"] and not got["heavy3"]["long_and_fast"]
    assert not got["anon"]["is_crawler"] and got["anon"]["user_share"] == 0.0
    assert len(got) == 74
