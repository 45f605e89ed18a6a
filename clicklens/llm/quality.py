"""Quality classifier: random Fourier features of document statistics, ridge regression and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import (
    character_tables, code_points, labelled_fold, shingle_hashes, summed_over_rows, text_blocks, word_hashes,
    word_spans,
)
from clicklens.session import stored

STATISTICS = 12
FEATURES = 256
BINS = 512
#: A document is good if its calibrated score reaches this.
ACCEPT = 0.3
CALIBRATION_FOLD = 4


def document_statistics(texts: list[str]) -> np.ndarray:
    """Twelve numbers that describe each text's length, characters, words and repetition; zeros for an empty text."""
    codes, starts = code_points(texts)
    is_word, lower = character_tables()
    chars = np.maximum(np.diff(starts) - 1, 1).astype(np.float64)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))

    def share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(doc[mask], minlength=len(texts)) / chars

    inside = is_word[codes]
    space = (codes == 32) | (codes == 9)
    line = codes == 10
    first, last = word_spans(codes)
    words, bounds = word_hashes(codes, starts)
    counts = np.diff(bounds)
    n = np.maximum(counts, 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, of))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
        return np.bincount(of[order][new], minlength=len(texts))

    shingles, to = shingle_hashes(words, bounds)
    n_shingles = np.diff(to)
    of = np.repeat(np.arange(len(texts)), n_shingles)
    lengths = (last - first).astype(np.float64)
    mean = np.bincount(owner, lengths, len(texts)) / n
    spread = np.sqrt(np.maximum(np.bincount(owner, lengths**2, len(texts)) / n - mean**2, 0))
    out = np.stack([
        np.log1p(chars), mean, spread,
        np.sqrt(share(~inside & ~space & ~line & (codes != 0))),
        share(lower[codes] != codes), share((codes >= 48) & (codes <= 57)), share(space), np.sqrt(share(line)),
        np.log(np.maximum(distinct(words, owner), 1)) / np.log(n + 1.0),
        np.bincount(owner[same], minlength=len(texts)) / n,
        1 - distinct(shingles, of) / np.maximum(n_shingles, 1),
        np.log1p(counts),
    ], axis=1)
    out[np.diff(starts) == 1] = 0
    return out


@dataclass(frozen=True)
class QualityModel:
    """Learned values; ``score`` applies them to document statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.levels, self.chances)


def fourier_features(x: np.ndarray, width: float = 3.0, seed: int = 5) -> np.ndarray:
    """Cosines whose inner products approximate a Gaussian kernel of the given width, and a constant."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(x.shape[1], FEATURES)) / width
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + phases), np.ones((len(x), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence to ``values``, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            total = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("statistics").to_pylist()), np.float64).reshape(-1, STATISTICS)


def fit(labelled: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Learn from rows of (statistics binary, label int, fold int).

    Sums over all rows give the scaling, the ridge weights (without the
    calibration fold) and the share of good documents by score in the
    calibration fold. Without both labels the score is the share of label 1,
    or 0.5 without any row.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, STATISTICS))
        for batch in batches:
            x = _matrix(batch)
            total += [np.full(STATISTICS, len(x)), x.sum(0), (x**2).sum(0)]
        return total

    n, sums, squares = summed_over_rows(labelled, moments, (3, STATISTICS))
    mean = sums / np.maximum(n, 1)
    scale = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 1e-9))
    start = QualityModel(mean, scale, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y = start.features(_matrix(batch)), np.array(batch.column("label").to_pylist(), float)
            total += np.hstack([x.T @ x, (x.T @ y)[:, None]])
        return total

    fitting = labelled.where(F.col("fold") != CALIBRATION_FOLD)
    both = summed_over_rows(fitting, normal_equations, (FEATURES + 1, FEATURES + 2))
    gram, target = both[:, :-1], both[:, -1]
    weights = np.linalg.solve(gram + penalty * max(gram[-1, -1], 1) * np.eye(len(gram)) / 100, target)

    def by_score(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((3, BINS))
        for batch in batches:
            raw = start.features(_matrix(batch)) @ weights
            y = np.array(batch.column("label").to_pylist(), float)
            to = np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
            total += [np.bincount(to, w, BINS) for w in (np.ones(len(y)), y, raw)]
        return total

    counts, good, raw = summed_over_rows(labelled.where(F.col("fold") == CALIBRATION_FOLD), by_score, (3, BINS))
    if not counts.sum():  # too few labelled rows for a fold of their own
        counts, good, raw = summed_over_rows(labelled, by_score, (3, BINS))
    if not counts.sum():
        return start
    used = counts > 0
    chances = isotonic(good[used] / counts[used], counts[used])
    return QualityModel(mean, scale, weights, raw[used] / counts[used], chances)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document, stored once for learning and scoring."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            rows = document_statistics(texts)
            yield pa.record_batch([batch.column("doc_id"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                  names=["doc_id", "statistics"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(docs.mapInArrow(described, "doc_id long, statistics binary"), "quality")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality, learned from ``labels.quality``.

    Labels teach only through documents outside fold 0 (see ``labelled_fold``);
    rows without a label or with another value than 0 and 1 teach nothing.
    Returns doc_id, held_out (fold 0), score (0 to 1) and predicted (1 from
    ``ACCEPT`` on). A null or empty text is scored as a text of length 0, and
    repeated rows are scored alike. An empty table gives no rows.
    """
    table = with_statistics(docs)
    known = labels.where(F.col("quality").isin(0, 1)).select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    labelled = table.join(known, "doc_id").withColumn("fold", labelled_fold().cast("int")).where("fold <> 0")
    model = fit(labelled.select("statistics", "label", "fold"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.clip(model.score(_matrix(batch)), 0, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return table.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", (labelled_fold() == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good, with all their columns; a null doc_id is kept, as it can't be matched."""
    rejected = score_quality(docs, labels).where("predicted = 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
