"""Context-triggered piecewise fingerprints of documents.

A rolling hash over seven characters marks chunk boundaries, each chunk adds
one character to the signature, and signatures taken at the same boundary
strength are compared by edit distance. An edit changes only the chunks it
touches, so related texts keep long common parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.blocks import code_points, mix, span_hashes, text_blocks
from clicklens.session import stored

WINDOW = 7
LENGTH = 64
CHUNKS = 32
COMMON_RUN = 4
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """``level:signature:signature`` of each text: one signature at its own level, one at the next coarser.

    At level k a boundary falls on every 2**k-th character on average. The
    text's length decides its level, so that ``CHUNKS`` chunks or up to twice as
    many are expected; from the 64th on, chunks are hashed together. An empty
    text gives ``0::``.
    """
    codes, starts = code_points(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    spread = mix(codes.astype(np.uint64))
    rolled = np.zeros(len(codes), np.uint64)
    place = np.arange(len(codes)) - starts[doc]
    for j in range(WINDOW):
        rolled[j:] += np.where(place[j:] >= j, spread[: max(len(codes) - j, 0)] << np.uint64(3 * j), np.uint64(0))
    rolled = mix(rolled)
    ones = rolled & ~(rolled + np.uint64(1))  # the unbroken ones at the low end
    level = np.minimum(np.log2(ones.astype(np.float64) + 1), 31).astype(np.int64)
    real = codes != 0
    level[starts[1:] - 1] = 0
    own = np.log2(np.maximum((np.diff(starts) - 1) / CHUNKS, 1)).astype(np.int64)
    signatures = []
    for k in (own, own + 1):
        ends = np.flatnonzero((level >= k[doc]) & real) + 1
        ends = np.union1d(ends, starts[1:] - 1)  # the last chunk runs to the end of the text
        owner = np.searchsorted(starts, ends - 1, "right") - 1
        owner[np.isin(ends, starts[:-1])] = -1  # empty texts
        ends, owner = ends[owner >= 0], owner[owner >= 0]
        place = np.arange(len(ends)) - np.searchsorted(owner, owner)
        final = np.append(owner[1:] != owner[:-1], True)
        keep = (place < LENGTH - 1) | final
        ends, owner = ends[keep], owner[keep]
        begin = np.append(0, ends[:-1])
        new = np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.zeros(0, bool)
        begin[: len(ends)][new] = starts[owner[new]]
        letters = ALPHABET[(span_hashes(codes, begin[: len(ends)], ends) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
        to = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        signatures.append([letters[a:b] for a, b in zip(to[:-1], to[1:], strict=True)])
    return [f"{k}:{a}:{b}" for k, a, b in zip(own.tolist(), *signatures, strict=True)]


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike the fingerprints of each pair are, from 0 to 1; equal ones give 1.

    The signatures of a common level are compared: 1 - d / (m + n), with d the
    insertions and deletions between them. Fingerprints more than one level
    apart, or without a common run of ``COMMON_RUN`` characters (a quarter of
    the shorter signature, if that is less), give 0.
    """
    out = np.zeros(len(left))
    pairs: list[tuple[int, bytes, bytes]] = []
    for i, (x, y) in enumerate(zip(left, right, strict=True)):
        if x == y:
            out[i] = 1
            continue
        (j, a, a2), (k, b, b2) = x.split(":"), y.split(":")
        if abs(int(j) - int(k)) > 1:
            continue
        a, b = (a, b) if j == k else (a2, b) if int(j) < int(k) else (a, b2)
        run = max(1, min(COMMON_RUN, min(len(a), len(b)) // 4))
        if {a[n : n + run] for n in range(len(a) - run + 1)} & {b[n : n + run] for n in range(len(b) - run + 1)}:
            pairs.append((i, a.encode(), b.encode()))
    if pairs:
        a = np.frombuffer(b"".join(p[1].ljust(LENGTH, b"<") for p in pairs), np.uint8).reshape(-1, LENGTH)
        b = np.frombuffer(b"".join(p[2].ljust(LENGTH, b">") for p in pairs), np.uint8).reshape(-1, LENGTH)
        common = np.zeros((len(pairs), LENGTH + 1), np.int8)
        for j in range(LENGTH):  # longest common subsequence, a row at a time for all pairs
            step = np.maximum(common[:, 1:], common[:, :-1] + (a[:, j : j + 1] == b))
            np.maximum.accumulate(step, axis=1, out=common[:, 1:])
        size = np.array([len(p[1]) + len(p[2]) for p in pairs])
        out[[p[0] for p in pairs]] = 2.0 * common[:, -1] / size
    return out


def edited(text: str, following: str) -> str:
    """The text with its second half (rounded down) replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str]) -> list:
    changed = [edited(t, n) for t, n in zip(texts, following, strict=True)]
    own, other, then = fingerprints(texts), fingerprints(changed), fingerprints(following)
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed]), pa.array(own), pa.array(other),
            pa.array(likeness(own, other)), pa.array(likeness(own, then))]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them and the next document.

    The next document is the one with the next greater doc_id (rows of equal
    id: by text; null ids first), and the first one follows the last. A null
    text counts as empty. Documents are sorted by range; the first and last of
    each range are set aside with their texts and matched afterwards.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [c.split()[0] for c in RESULT.split(", ")]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        begun = False
        for batch, texts in text_blocks(batches, block_chars=500_000):
            ids = batch.column("doc_id").to_pylist()
            if not begun:
                yield ends([ids[0]], [texts[0]], "first")
                begun = True
            if held:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids[-1], texts[-1]
            if len(ids) > 1:
                columns = _compared(ids[:-1], texts[:-1], texts[1:])
                yield pa.record_batch([*columns, pa.nulls(len(ids) - 1, pa.string()), pa.nulls(len(ids) - 1, pa.string())],
                                      names=[*names, "edge", "text"])
        if held:
            yield ends([held[0]], [held[1]], "last")

    def ends(ids: list, texts: list[str], edge: str) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        return pa.record_batch([pa.array(ids, pa.int64()), *[pa.nulls(1, t) for t in types[1:]], pa.array([edge]), pa.array(texts)],
                               names=[*names, "edge", "text"])

    ranges = docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    table = stored(ranges.mapInArrow(neighbours, RESULT + ", edge string, text string"), "fingerprints")
    edges = table.where("edge is not null").select("doc_id", "edge", "text")  # two rows per range
    order = Window.orderBy("doc_id", "edge")  # of one id, "first" stands before "last"
    everything = Window.orderBy("doc_id", "edge").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pending = edges.select("doc_id", "edge", "text", F.coalesce(F.lead("text").over(order), F.first("text").over(everything)).alias("following"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield pa.record_batch(_compared(batch.column("doc_id").to_pylist(), texts, batch.column("following").to_pylist()), names=names)

    last = pending.where("edge = 'last'").repartition(n).mapInArrow(matched, RESULT)
    return table.where("edge is null").select(*names).unionByName(last)
