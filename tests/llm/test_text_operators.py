"""Text operators against brute-force versions, exact round trips and held-out accuracy, with odd rows.

All texts, secrets and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from clicklens.llm import (
    contamination, fingerprints, language, near_duplicates, packing, personal_data, quality, repeats, secrets, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, bands string"
LABELS = "doc_id bigint, quality int, toxic int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "do", "ki", "lu", "me", "ra"], k=rng.randint(1, 4))) for _ in range(words))


def documents(texts: list[str | None]) -> list[tuple]:
    """Numbered rows; the last two columns have names that operators use inside."""
    return [(i, t, "xx", "s", len(t or ""), "d", "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    a, b = prose(1, 120), prose(2, 3000)
    return [a, None, "", "word", a, b, a.replace("ba", "BA", 1) + " end", f"x {a[:200]} y", "é😀" * 40, "-" * 300, b + " é"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = documents(texts)
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row twice


def test_repeats_match_brute_force(spark, docs, texts):
    seen: set[bytes] = set()
    want = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, window in enumerate(own):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        rest = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest())
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(texts) + 1
    assert all(tuple(r)[1:] == want[r.doc_id] for r in got)


def test_ids_of_very_long_white_space():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path) as file:
        encoding = packing.load_encoding(file.read())
    run = "\n " * 60_000
    # Made-up texts for the test: runs before letters, a special token, the end, and a character that only looks like space.
    texts = [run + "x", "a" + run + "<|endoftext|>b", run, run + "\x1c" + run + ".", "", " ", "a  b \t c \n"]
    for text, expected in zip(texts, tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False), strict=True):
        assert packing.encode(encoding, text) == np.array(expected.ids, "<u4").tobytes()
    assert len(packing.encode(encoding, " " * 3_000_000 + "x")) > 0  # beyond what the split pattern can search at once


def test_packing_round_trip(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack(docs, path, capacity=512).collect()
    ids = [np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids)) + len(ids[5])
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512


def test_closest_fill_is_the_best_subset():
    rng = random.Random(0)
    for _ in range(30):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        counts = {n: lengths.count(n) for n in lengths}
        used = packing.closest_fill(counts, 40)
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= 40)
        assert all(k <= counts[n] for n, k in used.items())


def test_near_duplicates_group_copies(docs, texts):
    rows = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    groups = [rows[i].group_id for i in range(len(texts))]
    assert groups == [0, 1, 1, 3, 0, 5, 0, 7, 8, 9, 5]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5, 7, 8, 9]


def test_near_duplicates_match_all_pairs(spark):
    """Edits of one text, many of them near some of the others only, are grouped as by comparing all pairs."""
    base, rows = prose(11, 150).split(), []
    for i in range(150):
        rng, words = random.Random(i), list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(30)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    group = list(range(len(rows)))
    rarity, texts = near_duplicates.shingle_rarity(docs), [t for _, t in rows]
    for i in range(len(rows)):
        for j, similarity in enumerate(near_duplicates.similarities([texts[i]] * i, texts[:i], rarity)):
            if similarity >= near_duplicates.SIMILARITY and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < 140
    assert {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()} == dict(enumerate(group))


def test_near_copies_of_a_large_group_stay_together(spark):
    """A third of the rows are one text with three changed words each: nine tenths of the shingles are the original's."""
    base, rows = prose(12, 300).split(), [prose(12, 300)]
    for i in range(1, 200):
        words = list(base)
        for place in (50, 150, 250):
            words[place + i % 40] = f"edit{i}at{place}"
        rows.append(" ".join(words))
    rows += [prose(1000 + i, 300) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert groups == {i: 0 if i < 200 else i for i in range(600)}


def test_texts_of_a_bucket_are_compared_only_if_they_share_edits(spark, monkeypatch):
    """Texts with three edits each, from a stock that others use too, are all about equally far apart."""
    base, rows = prose(14, 150).split(), []
    for i in range(200):
        rng, words = random.Random(i), list(base)
        for place in rng.sample(range(0, 150, 5), 3):
            words[place] = f"edit{rng.randrange(3)}at{place}"
        rows.append((i, " ".join(words)))
    compared, pairs = near_duplicates.compared, []

    def counted(some, texts, rarity):
        pairs.append(some.count())
        return compared(some, texts, rarity)

    monkeypatch.setattr(near_duplicates, "compared", counted)
    assert near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 200
    assert len(pairs) == 2 and pairs[1] < 4000


def test_contamination_matches_exact_containment(spark, docs, texts):
    items = [(0, texts[0][:300]), (1, prose(2, 3000)[500:700]), (2, prose(9, 40)), (3, None), (4, "word"), (4, "word")]
    got = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {(d, i) for d, t in enumerate(texts) for i, item in items
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert want >= {(0, 0), (5, 1), (3, 4)}


def test_secrets_by_form_and_by_randomness(spark):
    key = "AKIA" + "Q7" * 8
    mixed = "zX9kQ2vB7mT4hW8pL3nR6jY1cF5gD0sA"
    text = f"é😀 token: secret: abcdefghijklmn {key} 0123456789abcdef0 api_key = '{'k1' * 8}' plain {mixed}Uq and/some/long/path/of/plain/words"
    rows = [(0, text), (1, None), (2, ""), (0, text)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 4
    first = next(r for r in got if r.doc_id == 0)
    assert (first.n_assign, first.n_access, first.n_hex) == (1, 1, 1)
    found = {s.split(":")[0]: text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in first.spans.split(",")}
    assert found["access"] == key and found["hex"] == "0123456789abcdef0" and found["assign"].startswith("api_key")
    assert found.get("random", mixed + "Uq") == mixed + "Uq"
    assert all(r.spans == "" and r.base_sha256 == hashlib.sha256(b"").hexdigest() for r in got if r.doc_id)


def test_personal_data_patterns_and_network(spark):
    people = [f"{prose(i, 8)} mail {prose(i, 1)}.{i}@mail{i % 7}.example.com or +1 ({100 + i}) 555-{1000 + i} {prose(i + 50, 8)}" for i in range(60)]
    text = "é😀 a.b@c.example.org, 10.0.0.255 10.0.0.256; 4539 1488 0343 6467 +44 20 7946 0958 x@y"
    rows = [(i, t) for i, t in enumerate([text, None, "", *people])]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[0].n_email, got[0].n_ip, got[0].n_card, got[0].n_phone) == (1, 1, 1, 1)
    assert got[0].spans.startswith("email:3:20,ip:22:32") and got[1].spans == got[2].spans == ""
    masked = personal_data.mask_personal_data(spark.createDataFrame(documents([text, None, *people]), SCHEMA)).collect()
    assert masked[1].text is None and "[EMAIL], [IP]" in masked[0].text and masked[0].n_chars == len(masked[0].text)
    windows = [personal_data.learning_windows(t, i) for i, t in enumerate(people[:40])]
    network = personal_data.learn_spans(*[[w for part in side for w in part] for side in zip(*windows, strict=True)])
    spans = [set(s) & set(personal_data.pattern_spans(t)) for s, t in zip(network.spans(people[40:]), people[40:], strict=True)]
    assert sum(map(len, spans)) >= 30  # of 40 in texts that it has not seen


def test_fingerprints_follow_edits(docs, texts):
    got = sorted(fingerprints.compare_with_edits(docs).collect(), key=lambda r: r.doc_id)
    order = [*range(6), *range(5, len(texts))]
    for r, i, j in zip(got, order, [*order[1:], 0], strict=True):
        changed = fingerprints.edited(texts[i] or "", texts[j] or "")
        assert r.doc_id == i and r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == fingerprints.fingerprints([texts[i] or ""])[0]
    assert got[0].fingerprint == got[4].fingerprint
    assert fingerprints.likeness([got[0].fingerprint], [got[4].fingerprint])[0] == 1
    assert 0.4 < got[5].near_edited < 1  # half of the text is kept


def test_languages_and_mixed_text(spark):
    words = {"aa": ["kala", "mana", "tasa"], "bb": ["eno", "ore", "ile"], "cc": ["дом", "кот", "лес"]}
    rows = [(i, " ".join(random.Random(i).choices(words[k], k=30)), k) for i, k in enumerate(["aa", "bb", "cc"] * 20)]
    rows += [(100, None, "aa"), (101, "123 !", "aa"), (102, "kala mana eno", None)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows[:60])
    assert got[100].lang_pred == got[101].lang_pred == "und"
    model = language.fit(spark.createDataFrame(rows[:60], "doc_id bigint, text string, lang string").select("text", "lang"))
    assert [k for _, _, k in model.spans(["kala mana tasa kala mana eno ore ile ore eno ile"])[0]] == ["aa", "bb"]


def test_scores_on_held_out_documents(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(500):
        good, toxic = i % 3 > 0, i % 4 == 0
        text = prose(i, 60) if good else "### " * 20 + f"{prose(i, 1)} | " * 30
        if toxic:
            parts = text.split(" ")
            for _ in range(5):
                parts.insert(rng.randrange(len(parts)), rng.choice(["vilething", "nastyone"]))
            text = " ".join(parts)
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    rows += [(900, None), (901, "")]
    labels += [(900, None, None), (777, 1, 1)]
    docs, known = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, LABELS)
    for result, place in ((quality.score_quality(docs, known), 1), (toxicity.score_toxicity(docs, known), 2)):
        got = result.collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        held = [r for r in got if r.held_out and r.doc_id < 500]
        right = sum(r.predicted == labels[r.doc_id][place] for r in held)
        assert right >= 0.9 * len(held) > 50


def test_toxicity_is_learned_from_whole_texts(spark):
    """The made-up insults of a text stand in every other stretch of 48 words, from the second on."""
    rows = []
    for i in range(150):
        words = prose(i, 480).split()
        if i % 2:
            for at in range(48, 480, 96):
                words[at + 10 : at + 40 : 6] = ["vilething"] * 5
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, toxic) for i, _, toxic in rows], LABELS)
    held = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.held_out]
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.9 * len(held) > 15


def test_empty_tables_give_no_rows(spark):
    docs, known = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    results = [repeats.remove_repeats(docs), near_duplicates.group_near_duplicates(docs), secrets.find_secrets(docs),
               personal_data.find_personal_data(docs), fingerprints.compare_with_edits(docs), language.identify_languages(docs),
               quality.score_quality(docs, known), toxicity.score_toxicity(docs, known),
               contamination.find_contamination(docs, spark.createDataFrame([], "item_id bigint, text string")),
               packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_language_of_odd_words_and_long_texts(spark):
    rows = [(i, "der hund und die katze" if i % 2 else "the dog and the cat", "de" if i % 2 else "en") for i in range(60)]
    rows += [(100, "2nd 3rd", None), (101, "\u00b2 4 \u2167", None), (102, "1\u00e4", None)]
    long = "the dog and the cat " * 60_000 + "der hund und die katze " * 20_000
    rows.append((103, long, None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert got[100].lang_pred != "und" != got[102].lang_pred
    assert got[101].lang_pred == "und"
    assert (got[103].lang_pred, got[103].n_spans) == ("en", 2)


def test_short_benchmark_items_in_longer_texts(spark):
    items = [(1, "Capital of France"), (2, "the"), (3, "one two three four")]
    docs = [(1, "Paris is the capital of France, as all know."), (2, "capital of all France"), (3, "the"), (4, "one two three four"), (5, "one two three")]
    got = contamination.find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                           spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0)]
