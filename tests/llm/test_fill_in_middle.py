"""Moved middles against a plain version, and back to the exact texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from clicklens.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id: int | None, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_version_and_round_trip(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "bc", " ", "\t", "\n", "\x0e", "\x08", "é", "語", "😀", " ", " ", "<"], k=rng.randint(0, 40)))
             for _ in range(400)]
    texts += ["  ", "x <P> y", "<M>", "one", "\r\n", "word " * 400_000]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(9000, None, "n"), (None, "no id", "n"), (0, texts[0], "n")]
    moved = fill_in_middle.rearrange(spark.createDataFrame(rows, "doc_id bigint, text string, output string"))
    got = moved.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *plain_version(i, t or ""), t or "") for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_empty_table(spark):
    assert fill_in_middle.rearrange(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
