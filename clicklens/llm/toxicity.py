"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as its own vector and the mean vector of its letter
triples. Every text is scored whole, in overlapping windows of words, and is as
toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import character_tables, code_points, labelled_fold, mix, span_hashes, text_blocks, word_spans

WINDOW = 48
STRIDE = 36
HIDDEN = 12
VECTOR = 12
#: A word seen in fewer windows than this has no vector of its own.
MIN_WINDOWS = 3
TRIPLE_ROWS = 8192
#: The network learns from the whole texts of at most this many documents of each label.
SAMPLE_DOCUMENTS = 1200
MIN_STEPS = 150
#: Share of windows expected to be toxic; the network learns from both labels in equal parts and corrects for it afterwards.
PRIOR = 0.05
#: Least weight of a window from a toxic document.
DOUBT = 0.03
#: Rate of the word and triple vectors, whose steps are scaled by their table's largest gradient: a word moves as far as many windows agree on it.
TABLE_RATE = 0.1


@dataclass
class Text:
    """Words of a block: for each distinct word its hash and its letter triples; which distinct
    word stands at each place; and the words before each text."""

    places: np.ndarray
    words: np.ndarray
    triples: np.ndarray
    triple_bounds: np.ndarray
    bounds: np.ndarray


def read_text(texts: list[str]) -> Text:
    codes, starts = code_points(texts)
    lower = character_tables()[1][codes]
    first, last = word_spans(codes)
    plain = np.where(character_tables()[0][codes], lower, 0).astype(np.uint64)
    around = plain << np.uint64(21)
    around[1:] |= plain[:-1] << np.uint64(42)
    around[:-1] |= plain[1:]
    triples = (mix(around) % np.uint64(TRIPLE_ROWS)).astype(np.int64)
    hashes, one, places = np.unique(span_hashes(lower, first, last), return_index=True, return_inverse=True)
    sizes = (last - first)[one]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(bounds[-1]) + np.repeat(first[one] - bounds[:-1], sizes)
    return Text(places, hashes, triples[at], bounds, np.searchsorted(first, starts))


def _summed(rows: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows that go to each of ``size`` places."""
    out, order = np.zeros((size, rows.shape[1]), np.float32), np.argsort(to, kind="stable")
    first = np.flatnonzero(np.diff(to[order], prepend=-1))
    out[to[order][first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def windows(bounds: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; windows start ``stride`` words apart, and all words are covered."""
    counts = np.diff(bounds)
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // stride)), 0)
    doc = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    first = bounds[:-1][doc] + place * stride
    return first, np.minimum(WINDOW, bounds[1:][doc] - first), doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityNetwork:
    """The network's values, its scores and its learning."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 4):
        self.vocabulary, rng = vocabulary, np.random.default_rng(seed)  # sorted hashes; row 0 is for all other words

        def start(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {
            "word": rng.normal(size=(len(vocabulary) + 1, VECTOR)).astype(np.float32) * 0.1,
            "triple": rng.normal(size=(TRIPLE_ROWS, VECTOR)).astype(np.float32) * 0.1,
            "attend": start(2 * HIDDEN, HIDDEN), "focus": start(HIDDEN), "out": start(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }
        for way in ("right", "left"):
            self.p |= {f"in_{way}": start(2 * VECTOR, 3 * HIDDEN), f"again_{way}": start(HIDDEN, 3 * HIDDEN),
                       f"shift_{way}": np.zeros(3 * HIDDEN, np.float32)}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the word table for each hash."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def word_inputs(self, text: Text) -> np.ndarray:
        """Vector of each distinct word: its own, and the mean of its letter triples."""
        if not len(text.words):
            return np.zeros((0, 2 * VECTOR), np.float32)
        sums = np.add.reduceat(self.p["triple"][text.triples], text.triple_bounds[:-1], axis=0)
        return np.hstack([self.p["word"][self.rows(text.words)], sums / np.diff(text.triple_bounds)[:, None].astype(np.float32)])

    def _recur(self, inputs: np.ndarray, mask: np.ndarray, again: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states [time, window, HIDDEN]; ``keep`` receives what learning needs."""
        h, out = np.zeros((inputs.shape[1], HIDDEN), np.float32), np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        for t in range(len(inputs)):
            back = h @ again
            gates = _sigmoid(inputs[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[t, :, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
            step = (new - h) * ((1 - update) * mask[t])
            if keep is not None:
                keep.append((h, back, update, reset, new))
            h = h + step
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        hidden = np.tanh(states @ self.p["attend"])
        weight = np.exp(np.clip(hidden @ self.p["focus"], -20, 20)) * mask[:, :, 0]
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(0)
        return hidden, weight, pooled, pooled @ self.p["out"] + self.p["bias"]

    def window_scores(self, text: Text, first: np.ndarray, length: np.ndarray, rows: int = 2000) -> np.ndarray:
        """Chance of toxicity of each window."""
        inputs, out = self.word_inputs(text), np.zeros(len(first), np.float32)
        ready = {way: inputs @ self.p[f"in_{way}"] + self.p[f"shift_{way}"] for way in ("right", "left")}
        steps = np.arange(WINDOW)[:, None]
        for a in range(0, len(first), rows):
            f, n = first[a : a + rows], length[a : a + rows]
            mask = (steps < n)[:, :, None].astype(np.float32)
            at = text.places[np.minimum(f + steps, len(text.places) - 1)]
            right = self._recur(ready["right"][at], mask, self.p["again_right"], None)
            left = self._recur(ready["left"][at[::-1]], mask[::-1], self.p["again_left"], None)[::-1]
            out[a : a + rows] = _sigmoid(self._pool(np.concatenate([right, left], 2), mask)[-1])
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text: that of its most toxic window; a text without words gives 0."""
        text = read_text(texts)
        first, length, doc = windows(text.bounds)
        out = np.zeros(len(texts))
        if len(first):
            even = self.window_scores(text, first, length).astype(np.float64)
            np.maximum.at(out, doc, even * PRIOR / (even * PRIOR + (1 - even) * (1 - PRIOR)))
        return out

    def _gradients(self, text: Text, first: np.ndarray, length: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p, steps = self.p, np.arange(WINDOW)[:, None]
        mask = (steps < length)[:, :, None].astype(np.float32)
        at = text.places[np.minimum(first + steps, len(text.places) - 1)]
        used, place = np.unique(at, return_inverse=True)
        place = place.reshape(at.shape)
        sizes = np.diff(text.triple_bounds)[used]
        ends = np.cumsum(sizes)
        triples = text.triples[np.arange(ends[-1]) + np.repeat(text.triple_bounds[used] - (ends - sizes), sizes)]
        inputs = self.word_inputs(Text(used, text.words[used], triples, np.concatenate(([0], ends)), text.bounds))
        kept: dict[str, list] = {"right": [], "left": []}
        x = {"right": place, "left": place[::-1]}
        m = {"right": mask, "left": mask[::-1]}
        out = {w: self._recur((inputs @ p[f"in_{w}"] + p[f"shift_{w}"])[x[w]], m[w], p[f"again_{w}"], kept[w]) for w in x}
        states = np.concatenate([out["right"], out["left"][::-1]], 2)
        importance = weight / len(labels)
        hidden, weight, pooled, logit = self._pool(states, mask)
        error = ((_sigmoid(logit) - labels) * importance).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_weight = (states * d_pooled).sum(2)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        d_hidden = d_score[:, :, None] * p["focus"] * (1 - hidden**2)
        g["focus"] = (hidden * d_score[:, :, None]).sum((0, 1))
        g["attend"] = states.reshape(-1, 2 * HIDDEN).T @ d_hidden.reshape(-1, HIDDEN)
        d_states = weight[:, :, None] * d_pooled + d_hidden @ p["attend"].T
        d_inputs = np.zeros_like(inputs)
        for way, d_out in (("right", d_states[:, :, :HIDDEN]), ("left", d_states[::-1, :, HIDDEN:])):
            d_x, d_h, again = np.zeros((*place.shape, 3 * HIDDEN), np.float32), np.zeros(d_out.shape[1:], np.float32), p[f"again_{way}"]
            g[f"again_{way}"] = np.zeros_like(again)
            for t in range(WINDOW - 1, -1, -1):
                h, back, update, reset, new = kept[way][t]
                d_h = d_h + d_out[t]
                d_step = d_h * m[way][t]
                d_new = d_step * (1 - update) * (1 - new**2)
                d_update = d_step * (h - new) * update * (1 - update)
                d_reset = d_new * back[:, 2 * HIDDEN :] * reset * (1 - reset)
                d_x[t] = np.hstack([d_update, d_reset, d_new])
                d_back = np.hstack([d_update, d_reset, d_new * reset])
                g[f"again_{way}"] += h.T @ d_back
                d_h = d_h - d_step * (1 - update) + d_back @ again.T
            per_word = _summed(d_x.reshape(-1, 3 * HIDDEN), x[way].ravel(), len(used))
            g[f"in_{way}"], g[f"shift_{way}"] = inputs.T @ per_word, per_word.sum(0)
            d_inputs += per_word @ p[f"in_{way}"].T
        g["word"] = _summed(d_inputs[:, :VECTOR], self.rows(text.words[used]), len(self.vocabulary) + 1)
        g["triple"] = _summed(np.repeat(d_inputs[:, VECTOR:] / sizes[:, None], sizes, axis=0), triples, TRIPLE_ROWS)
        return g

    def learn(self, text: Text, first: np.ndarray, length: np.ndarray, labels: np.ndarray, weight: np.ndarray,
              epochs: int = 5, batch: int = 128, rate: float = 0.01) -> ToxicityNetwork:
        """Learn the labels of the given windows by Adam steps."""
        rng, step = np.random.default_rng(1), 0
        for label in (0, 1):  # both labels count alike
            weight = np.where(labels == label, weight * len(labels) / 2 / max(weight[labels == label].sum(), 1e-9), weight)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for _ in range(max(epochs, -(-MIN_STEPS * batch // max(len(first), 1)))):
            for part in np.array_split(rng.permutation(len(first)), max(1, len(first) // batch)):
                step += 1
                for k, g in self._gradients(text, first[part], length[part], labels[part], weight[part]).items():
                    a, b = moments[k]
                    table = k in ("word", "triple")
                    a += 0.1 * (g - a)
                    b += 0.01 * ((g * g).max() - b if table else g * g - b)
                    self.p[k] -= ((TABLE_RATE if table else rate) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self


def learn_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityNetwork:
    """Learn from texts that carry their document's label.

    Most of a toxic document may be clean. So two networks first learn from
    half of the windows each and judge the other half, and a window labelled
    toxic teaches the final network the more, the more toxic it looks to the
    one that never saw it. So these windows share no words.
    """
    text = read_text(texts)
    first, length, doc = windows(text.bounds, WINDOW)
    labels = np.asarray(labels, np.float32)[doc]
    steps = np.arange(WINDOW)
    inside = steps < length[:, None]
    seen = np.where(inside, text.places[np.minimum(first[:, None] + steps, len(text.places) - 1)], -1)
    words, windows_with = np.unique(np.unique(seen + np.arange(len(first))[:, None] * (len(text.words) + 1) + 1) % (len(text.words) + 1), return_counts=True)
    vocabulary = text.words[words[(words > 0) & (windows_with >= MIN_WINDOWS)] - 1]
    half = np.arange(len(first)) % 2 == 0
    weight = np.ones(len(first))
    for side in (half, ~half):
        if {0, 1} <= set(labels[side]):
            judge = ToxicityNetwork(vocabulary).learn(text, first[side], length[side], labels[side], weight[side] * 0 + 1, epochs=3)
            scores = judge.window_scores(text, first[~side], length[~side])
            weight[~side] = np.where(labels[~side] == 1, DOUBT + (1 - DOUBT) * scores**2, 1)
    return ToxicityNetwork(vocabulary).learn(text, first, length, labels, weight)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label): the whole texts of a bounded sample of labelled documents outside fold 0."""
    known = labels.where(F.col("toxic").isin(0, 1)).where(labelled_fold() != 0).select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("label") == label).orderBy(*order).limit(SAMPLE_DOCUMENTS) for label in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # at most 2 x SAMPLE_DOCUMENTS labels
    return sample.select(F.coalesce("text", F.lit("")).alias("text"), "label")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's toxicity, learned from ``labels.toxic`` outside fold 0 (see ``labelled_fold``).

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on). A
    null text or one without words scores 0; so do all texts if there are no
    examples of both labels. Repeated rows score alike; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    examples = sorted((r.text, r.label) for r in labelled_sample(docs, labels).collect())
    network = None
    if len({label for _, label in examples}) == 2:
        network = learn_toxicity([t for t, _ in examples], np.array([label for _, label in examples]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            score = network.score(texts) if network else np.zeros(len(texts))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score, pa.float64())], names=["doc_id", "score"])

    return docs.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", (labelled_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
