"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from clicklens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    rng = random.Random(5)
    words: Counter[str] = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcdé", k=rng.randint(6, 9)))
        words[word] += rng.choice([1, 2, 30, 400])
        for _ in range(6):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1):]] += rng.choice([1, 2, 3, 40])
    words += Counter({"bbbbaaa": 5000, "bbbbaaac": 400, "bbbbaaacc": 30, "bbbbaaaccd": 2})  # each a variant of the one before
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    form = {}
    for w, n in kept.items():
        best = min(near[w], key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 10 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)]
    got = {r.word: tuple(r) for r in spelling.group_spellings(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert got == {w: (w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(form[form[w]] for w in kept if form[w]), "the words hold a chain of forms"


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Éa-Bc1dÿ×x"), (2, None), (3, ""), (None, "A")], "doc_id int, text string")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, "Éa"), (1, "bc"), (1, "dÿ×x"), (None, "a")]


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).collect() == []
