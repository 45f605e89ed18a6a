"""Helpers for operators that work on blocks of texts inside Spark tasks.

A task receives Arrow batches; ``text_blocks`` cuts them into blocks of
bounded text, and the other functions turn a block into numpy arrays of code
points, words and word shingles, so that no Python code runs per character.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def text_blocks(
    batches: Iterable[pa.RecordBatch], text: str = "text", block_chars: int = BLOCK_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about ``block_chars`` characters, or one longer text; null text is empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > block_chars:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def summed_over_rows(
    df: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum of a matrix of fixed ``shape`` over all rows of ``df``.

    ``part`` adds up the matrix of one task's rows. The tasks' matrices are
    shuffled by matrix row and added there, so the driver receives one matrix.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.asarray(part(batches), dtype=np.float64)
        filled = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch({"row": pa.array(filled, pa.int32()), "cells": [matrix[i].tobytes() for i in filled]},
                              schema=pa.schema([("row", pa.int32()), ("cells", pa.binary())]))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                values = np.frombuffer(cells, np.float64)
                sums[row] = sums[row] + values if row in sums else values
        yield pa.record_batch({"row": pa.array(sums.keys(), pa.int32()), "cells": [v.tobytes() for v in sums.values()]},
                              schema=pa.schema([("row", pa.int32()), ("cells", pa.binary())]))

    schema = "row int, cells binary"
    total = np.zeros(shape)
    for r in df.mapInArrow(parts, schema).repartition("row").mapInArrow(added, schema).collect():
        total[r["row"]] = np.frombuffer(r["cells"], np.float64)
    return total


def labelled_fold(doc_id: str = "doc_id"):
    """Column: remainder (0 to 4) that deals documents into folds; 0 is held out from all learning. A null id falls into fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0))


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it belongs to a word (letters and digits), and its lower-case form."""
    word = np.zeros(0x110000, bool)
    lower = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x30000):  # no letters with case and no digits lie beyond
        char = chr(code)
        if char.isalnum():
            word[code] = True
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
    word[0x30000:0x33480] = True  # further CJK ideographs
    return word, lower


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by one 0, and the position where each text starts (and one past the end)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    joined = "\0".join(texts) + "\0" if texts else ""
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    with np.errstate(over="ignore"):
        out = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal spans have equal hashes wherever they stand."""
    n = 1 << max(16, int(len(codes) + 1).bit_length())
    up, down = _powers(n)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters and digits."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = character_tables()[0][codes]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words before each text (and in all)."""
    first, last = word_spans(codes)
    return span_hashes(character_tables()[1][codes], first, last), np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` successive words of a text, and the number of them before each text (and in all).

    A text of fewer than ``k`` words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    to = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(to[-1]) + np.repeat(bounds[:-1] - to[:-1], n)
    left = np.repeat(bounds[1:], n) - at  # words from here to the end of the text
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    for j in range(k):
        out = out * np.uint64(_BASE) + np.where(left > j, padded[at + j], np.uint64(0))
    return mix(out), to
