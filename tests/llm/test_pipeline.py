"""The whole path from documents to packed sequences, with odd rows. All texts and the address are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import LABELS, SCHEMA, prose


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    good = {i: prose(i, 150) for i in range(60)}
    junk = {i: " ".join(rng.choice(["$$", "1|2", "##", "WIN", "!!"]) for _ in range(150)) for i in range(100, 160)}
    item = prose(900, 30)
    more = {
        200: good[7], 201: f"{good[7]} end", 202: f"{prose(901, 80)} {item} {prose(902, 80)}",
        203: f"{prose(903, 100)} ann@example.org {prose(904, 50)}", 204: None, 205: "",
    }
    rows = [(i, t, "xx", "s", len(t or ""), "d", "b") for i, t in (good | junk | more).items()]
    rows += [rows[3], (None, prose(905, 150), "xx", "s", 1, "d", "b")]
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA),
        "labels": spark.createDataFrame([(i, int(i < 100), 0) for i in good | junk], LABELS),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    given = {}

    def recorded(name, stage):
        def run(spark, docs, base_dir):
            given[name] = {r.doc_id: r.text for r in docs.collect()}
            assert docs.columns == tables["documents"].columns
            return stage(spark, docs, base_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [recorded(*s) for s in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert list(given) == ["quality", "near_duplicates", "contamination", "personal_data", "packing"]
    clean = {*good, 202, 203, None}
    assert {*clean, 200, 201} <= given["near_duplicates"].keys() and not junk.keys() & given["near_duplicates"].keys()
    assert clean <= given["contamination"].keys() and not {200, 201} & given["contamination"].keys()
    assert given["personal_data"].keys() == given["contamination"].keys() - {202}
    assert "ann@example.org" not in given["packing"][203] and "[EMAIL]" in given["packing"][203]
    assert {r.doc_id for r in pieces} == given["packing"].keys() == given["personal_data"].keys()
    assert max(r.offset + r.length for r in pieces) <= 2048
