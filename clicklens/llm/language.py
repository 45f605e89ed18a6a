"""Language identification of mixed-language text.

Each word is scored for every learned language by its letter triples. The
word's script narrows the candidates, and a Viterbi pass with a penalty for
switching labels spans of words with languages.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import character_tables, code_points, labelled_fold, mix, summed_over_rows, text_blocks, word_spans

BUCKETS = 1 << 15
SWITCH_PENALTY = 10.0
#: Longer texts are labelled in stretches of so many words; each takes in ``OVERLAP`` more words on either side.
STRETCH = 4096
OVERLAP = 64
#: A language is a candidate for a script that writes at least this share of its learned words.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"
#: First code points of script ranges; each range runs to the next one.
SCRIPTS = {
    0: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "armenian", 0x590: "hebrew", 0x600: "arabic",
    0x900: "devanagari", 0x980: "other indic", 0xE00: "thai", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin",
    0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other",
}
_NAMES = sorted(set(SCRIPTS.values()))


def _script_of(codes: np.ndarray) -> np.ndarray:
    of_range = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
    return of_range[np.searchsorted(list(SCRIPTS), codes, "right") - 1]


@functools.cache
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    letters = np.zeros(0x110000, bool)
    letters[:0x33480] = [chr(c).isalpha() for c in range(0x33480)]  # none lie beyond
    return letters


@dataclass
class Words:
    """Words that hold a letter, in a block of texts."""

    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray  # words before each text, and in all
    script: np.ndarray
    triples: np.ndarray  # bucket of the letter triple around each character
    starts: np.ndarray


def read_words(texts: list[str]) -> Words:
    codes, starts = code_points(texts)
    is_word, lower = character_tables()
    first, last = word_spans(codes)
    letters = np.append(np.flatnonzero(letter_table()[codes]), len(codes))
    letter = letters[np.searchsorted(letters, first)]  # the first letter from each word's start on
    first, last, letter = (x[letter < last] for x in (first, last, letter))
    plain = np.where(is_word[codes], lower[codes], 0).astype(np.uint64)
    around = plain << np.uint64(21)
    around[1:] |= plain[:-1] << np.uint64(42)
    around[:-1] |= plain[1:]
    triples = (mix(around) % np.uint64(BUCKETS)).astype(np.int64)
    return Words(first, last, np.searchsorted(first, starts), _script_of(codes[letter]), triples, starts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-probability of each triple by language
    allowed: np.ndarray  # by script and language

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word by language; languages not written in its script are ruled out."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        edges = np.stack([words.first, words.last], 1).ravel()
        sums = np.add.reduceat(np.vstack([self.scores[words.triples], self.scores[:1] * 0]), edges, axis=0)[::2]
        return np.where(self.allowed[words.script], sums, sums - 1000)

    def label(self, words: Words) -> np.ndarray:
        """Best language of each word in its text: the path of highest score less the penalties for switching."""
        scores, counts = self.word_scores(words), np.diff(words.bounds)
        parts = np.maximum(-(-counts // STRETCH), 1)
        if parts.max(initial=1) == 1:
            return self._best_path(scores, words.bounds)
        text = np.repeat(np.arange(len(counts)), parts)
        begin = words.bounds[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        end = np.minimum(begin + STRETCH, words.bounds[text + 1])
        wide = [np.maximum(begin - OVERLAP, words.bounds[text]), np.minimum(end + OVERLAP, words.bounds[text + 1])]
        to = np.concatenate(([0], np.cumsum(wide[1] - wide[0])))
        at = np.arange(to[-1]) + np.repeat(wide[0] - to[:-1], np.diff(to))
        own = (at >= np.repeat(begin, np.diff(to))) & (at < np.repeat(end, np.diff(to)))
        return self._best_path(scores[at], to)[own]

    def _best_path(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.diff(bounds)
        order = np.argsort(-counts, kind="stable")
        begin, counts = bounds[:-1][order], counts[order]
        states = np.zeros(len(scores), np.int16)
        if not len(scores) or len(self.languages) == 1:
            return states
        active = np.searchsorted(-counts, -np.arange(counts[0]), "left")  # texts with more than t words
        value, came = scores[begin[: active[0]]], np.zeros(scores.shape, np.int16)
        own = np.arange(len(self.languages), dtype=np.int16)
        ended = np.zeros(active[0], np.int16)
        for t in range(1, counts[0]):
            n = active[t]
            if n < len(value):
                ended[n : len(value)] = value[n:].argmax(1)
                value = value[:n]
            best = value.argmax(1)
            switched = value[np.arange(n), best] - SWITCH_PENALTY
            at = begin[:n] + t
            came[at] = np.where(value >= switched[:, None], own, best[:, None])
            value = np.maximum(value, switched[:, None]) + scores[at]
        ended[: len(value)] = value.argmax(1)
        for t in range(counts[0] - 1, -1, -1):
            n = active[t]
            at = begin[:n] + t
            states[at] = ended[:n]
            ended[:n] = came[at, ended[:n]]
        return states

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """(start, end, language) of each stretch of words in one language, per text."""
        words = read_words(texts)
        states, out = self.label(words), []
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            cut = [a, *(np.flatnonzero(np.diff(states[a:b])) + a + 1), b] if b > a else []
            out.append([(int(words.first[s] - words.starts[i]), int(words.last[e - 1] - words.starts[i]), self.languages[states[s]])
                        for s, e in zip(cut[:-1], cut[1:], strict=True)])
        return out


def fit(known: DataFrame) -> LanguageModel:
    """Count letter triples and scripts by language over all rows of (text, lang)."""
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())  # one row per language
    place, size = {name: i for i, name in enumerate(languages)}, max(len(languages), 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        triples, scripts = np.zeros(BUCKETS * size), np.zeros(len(_NAMES) * size)
        for batch, texts in text_blocks(batches):
            words = read_words(texts)
            lang = np.array([place[x] for x in batch.column("lang").to_pylist()])
            each = np.repeat(lang, np.diff(words.bounds))
            scripts += np.bincount(words.script * size + each, minlength=len(scripts))
            inside = np.zeros(len(words.triples) + 1, np.int8)
            inside[words.first] += 1
            inside[words.last] -= 1
            used = np.cumsum(inside[:-1]) > 0
            doc = np.repeat(lang, np.diff(words.starts))
            triples += np.bincount(words.triples[used] * size + doc[used], minlength=len(triples))
        return np.concatenate([triples, scripts]).reshape(-1, size).T

    counts = summed_over_rows(known, counted, (size, BUCKETS + len(_NAMES))).T
    triples, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    allowed[~allowed.any(1)] = True  # a script that no language was learned in narrows nothing
    return LanguageModel(languages, np.log(triples / triples.sum(0)).astype(np.float32), allowed)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict each document's main language, learned from ``lang`` outside fold 0 (see ``labelled_fold``).

    Returns doc_id, held_out, lang_pred (the language of most letters), score
    (its share of the letters) and n_spans (stretches of one language). A null
    text or one without a letter gives ``und`` with score 0, as does every text if no language can be learned. Repeated rows
    are predicted alike; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    model = fit(docs.where("lang is not null and text is not null").where(labelled_fold() != 0).select("text", "lang"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_chars=2_000_000):
            words, size = read_words(texts), max(len(model.languages), 1)
            owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            if model.languages:
                states = model.label(words)
            else:
                states, owner = np.zeros(0, int), owner[:0]
            letters = (words.last - words.first)[: len(owner)]
            table = np.bincount(owner * size + states, letters, len(texts) * size).reshape(-1, size)
            total, best = table.sum(1), table.argmax(1)
            change = np.ones(len(owner), bool)
            change[1:] = (owner[1:] != owner[:-1]) | (states[1:] != states[:-1])
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([model.languages[b] if t else UNDETERMINED for b, t in zip(best, total, strict=True)], pa.string()),
                pa.array(table.max(1) / np.maximum(total, 1)),
                pa.array(np.bincount(owner[change], minlength=len(texts)), pa.int64()),
            ], names=["doc_id", "lang_pred", "score", "n_spans"])

    rows = docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double, n_spans long")
    return rows.select("doc_id", (labelled_fold() == 0).alias("held_out"), "lang_pred", "score", "n_spans")
