"""Rearrangement of documents for training on filling in a missing middle.

A text is cut into units (a word with the white space before it), and two unit
ends are drawn: what lies between them is the middle. The ends are found on the
UTF-8 bytes of many texts at once, read as 64-bit words: arithmetic on a word
marks the bytes that end a unit, a bit count gives the units of each word, a
search in the running counts finds the word of the n-th unit, and a multiplication
finds the byte inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.string())])


def _white(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or lies from 0x09 to 0x0D."""
    low = words & ~_HIGH
    control = (low + np.uint64(0x80 - 0x09) * _ONES) & ~(low + np.uint64(0x80 - 0x0E) * _ONES)
    space = ~((low ^ np.uint64(0x20) * _ONES) + np.uint64(0x7F) * _ONES)
    return (control | space) & ~words & _HIGH


class Marks:
    """Marked bytes (the high bit of each) of an array of words: how many lie before a byte, and where the n-th lies."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word, shift = place >> 3, (place & 7).astype(np.uint64) * np.uint64(8)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((np.uint64(1) << shift) - np.uint64(1)))

    def select(self, number: np.ndarray) -> np.ndarray:
        """Place of the marked byte with each number, from 1."""
        word = np.searchsorted(self.before, number) - 1
        left = (number - self.before[word]).astype(np.uint64)
        running = (self.marks[word] >> np.uint64(7)) * _ONES  # each byte holds the marks up to it
        reached = ((running | _HIGH) - left * _ONES) & _HIGH
        return 8 * word + 8 - np.bitwise_count(reached)


def unit_marks(joined: bytes, bounds: np.ndarray) -> tuple[Marks, Marks]:
    """The bytes that end a unit, and those that start a character, of texts that lie between ``bounds``."""
    words = np.frombuffer(joined + bytes(16 - len(joined) % 8), "<u8")
    white = _white(words)
    following = white >> np.uint64(8)
    following[:-1] |= white[1:] << np.uint64(56)
    ends = ~white & following & _HIGH
    last = bounds[1:][np.diff(bounds) > 0] - 1  # a text's last byte ends a unit, white space at its end being one
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << ((last & 7).astype(np.uint64) * np.uint64(8)))
    return Marks(ends), Marks(~(words & ~(words << np.uint64(1))) & _HIGH)


def rearrange(docs: DataFrame, seed: str = "42", percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of about ``percent`` of the documents to their end.

    A digest of seed and doc_id draws two unit ends and the form: ``spm``
    (suffix, prefix, middle) for ``suffix_first`` in a hundred of the
    rearranged documents, ``psm`` for the others, each part after its marker.
    Empty and null texts, and texts that hold a marker, stay as they are
    (``plain``). Returns doc_id, n (units), form, prefix_chars, middle_chars
    (null if plain) and output; repeated rows give equal rows, a null doc_id is drawn as an empty one.
    """

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            ids = batch.column("doc_id").to_pylist()
            parts = [t.encode() for t in texts]
            bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
            ends, characters = unit_marks(b"".join(parts), bounds)
            digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
            drawn = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
            before = ends.rank(bounds)
            n = np.diff(before)
            cuts = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1)
            places = np.repeat(bounds[:-1, None], 2, axis=1)
            inside = cuts > 0
            places[inside] = ends.select((cuts + before[:-1, None])[inside]) + 1
            chars = np.diff(characters.rank(np.column_stack([bounds[:-1], places])), axis=1)
            whole = (drawn[:, 2] % 100 >= percent) | (n == 0)
            first = drawn[:, 3] % 100 < suffix_first
            forms, outputs = [], []
            for i, ((a, b), text) in enumerate(zip((places - bounds[:-1, None]).tolist(), parts, strict=True)):
                if whole[i] or any(m in texts[i] for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(texts[i])
                    continue
                prefix, middle, suffix = (p.decode() for p in (text[:a], text[a:b], text[b:]))
                forms.append("spm" if first[i] else "psm")
                outputs.append(f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if first[i]
                               else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
            plain = np.array([f == "plain" for f in forms])
            yield pa.record_batch([pa.array(ids, pa.int64()), n, pa.array(forms), pa.array(chars[:, 0], mask=plain),
                                   pa.array(chars[:, 1], mask=plain), pa.array(outputs)], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        moved, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
