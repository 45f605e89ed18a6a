"""Removal of byte passages that an earlier document already holds, by distributed suffix sorting.

A passage counts if it is at least ``LENGTH`` bytes long. Every window of that
length is assigned to the least hash of its 12-byte parts, so equal windows of any two
documents meet in one bucket; windows in a row with the same least hash travel
as one stretch of text. A bucket's windows are sorted as suffixes: a multikey
quicksort orders them by several bytes at a time, and passes over the deeper
words in which all members of a group are equal. Equal windows then stand together.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import _powers, mix, text_blocks

LENGTH = 50
GRAM = 12
#: Bytes to which all windows of a bucket are sorted; groups that are left share a long prefix.
SHALLOW = 16
#: Bytes of stretches in a bucket; stretches overlap and hold about four times the text.
BUCKET_BYTES = 16_000_000
_NULL_ID = -(1 << 62)
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
_ROWS = "bucket bigint, body binary, places binary"


def stretches(joined: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one least hash: start, end, that hash, identity of the text and number of its document."""
    data, width = np.frombuffer(joined, np.uint8), LENGTH - GRAM + 1
    up, down = _powers(1 << max(16, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * up[: len(data)], out=sums[1:])
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    n = len(grams) - width + 1
    rows = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(grams)] = grams
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.arange(n) + LENGTH <= bounds[1:][doc]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    first, last = first[inside[first]], last[inside[first]]
    end = last + LENGTH
    identity = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
    return first, end, least[first], identity, doc[first]


def _groups(group: np.ndarray) -> np.ndarray:
    """Start of each run of equal numbers."""
    return np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)


def in_several(doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which members belong to groups of more than one document, and those members' groups numbered from 0; ``group`` is in order."""
    first = _groups(group)
    if not len(first):
        return np.zeros(0, bool), first
    sizes = np.diff(np.append(first, len(group)))
    keep = np.repeat(np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first), sizes)
    return keep, np.repeat(np.arange(len(first)), sizes)[keep]


def repeated_windows(data: np.ndarray, at: np.ndarray, doc: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which windows (starts ``at`` in ``data``) equal one of a smaller document.

    ``group``, in ascending order, keeps apart what can't be equal. Down to
    ``SHALLOW`` bytes, a group's number and the next bytes that fit beside it
    in 64 bits are sorted as one key. Groups that are left then have a long
    prefix in common, and only those that differ in a word are sorted by it.
    """
    words = np.ndarray(max(len(data) - 7, 0), ">u8", data, 0, (1,))  # the 8 bytes from each position on
    keep, group = in_several(doc, group)
    order, depth = np.flatnonzero(keep), 0
    while len(order) and depth < LENGTH:
        depth = min(depth, LENGTH - 8)
        word = words[at[order] + depth].astype(np.uint64)
        if depth < SHALLOW:
            step = (64 - int(group[-1]).bit_length()) // 8
            key = word >> np.uint64(64 - 8 * step)
            if step < 8:
                key |= group.astype(np.uint64) << np.uint64(8 * step)
            sort = np.argsort(key)
            order, key = order[sort], key[sort]
            new = np.append(True, key[1:] != key[:-1])
        else:
            step, first = 8, _groups(group)
            differs = np.minimum.reduceat(word, first) != np.maximum.reduceat(word, first)
            part = np.flatnonzero(np.repeat(differs, np.diff(np.append(first, len(group)))))
            sort = part[np.lexsort((word[part], group[part]))]
            order[part], word[part] = order[sort], word[sort]
            new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))
        depth += step
        keep, group = in_several(doc[order], np.cumsum(new))
        order = order[keep]
    out = np.zeros(len(at), bool)
    if len(order):
        first = _groups(group)
        ids = doc[order]
        out[order] = ids > np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(ids))))
    return out


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, their bytes of equal weight side by side, compressed."""
    table = np.stack([c.astype("<i8") for c in columns])
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)).tobytes(), 3)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(columns, -1)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[], [], []]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                           names=["bucket", "body", "places"])


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[bytes | None, bytes]]]]:
    """(body, places) of the rows of each bucket, from rows sorted by bucket."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "body", "places")), strict=True))
    for bucket, group in itertools.groupby(rows, key=lambda row: row[0]):
        yield bucket, ((body, places) for _, body, places in group)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Texts are taken as UTF-8 bytes and judged as they came, not as they are
    left. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept_sha256 (digest of the bytes that remain). A null text is empty. Rows
    with one doc_id count as one document against the others; null ids come
    first. An empty table gives no rows.

    Within a block of documents, a stretch that a smaller document holds too
    is settled at once, so that a passage in very many documents sends one
    stretch per block to its bucket.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 4 * size // BUCKET_BYTES
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=5)
        for batch, texts in text_blocks(batches, block_chars=2_000_000):
            parts = [t.encode("utf-8", "surrogatepass") for t in texts]
            bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
            joined, ids = b"".join(parts), batch.column("doc").to_numpy()
            first, end, least, identity, doc = stretches(joined, bounds)
            if not len(first):
                continue
            order = np.lexsort((ids[doc], identity))
            same = _groups(identity[order])
            holder = np.repeat(ids[doc[order]][same], np.diff(np.append(same, len(order))))
            settled = np.zeros(len(first), bool)
            settled[order] = ids[doc[order]] > holder
            place = first - bounds[doc]
            part = (least >> np.uint64(20) & np.uint64(0xFFFFFF)).astype(np.int64)  # enough to tell most stretches of a bucket apart
            to = (least % np.uint64(buckets)).astype(np.int64)
            rows = []
            for known in (False, True):
                chosen = np.flatnonzero(settled == known)
                chosen = chosen[np.lexsort((part[chosen], to[chosen]))]
                for group in np.split(chosen, _groups(to[chosen])[1:]) if len(chosen) else []:
                    sizes = (end - first)[group]
                    body = None
                    if not known:
                        spans = zip(first[group].tolist(), end[group].tolist(), strict=True)
                        body = squeeze.compress(b"".join([joined[a:b] for a, b in spans]))
                    rows.append((int(to[group[0]]), body, packed(ids[doc[group]], place[group], sizes, np.diff(part[group], prepend=0))))
            yield _batch(rows)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Covered ranges (document, start, end) of each bucket, packed by the documents' buckets."""
        for _, rows in by_bucket(batches):
            settled, bodies, places = [], [], []
            for body, place in rows:
                place = unpacked(place, 4)
                if body is None:
                    settled.append(np.stack([place[0], place[1], place[1] + place[2]]))
                else:
                    bodies.append(zstandard.decompress(body))
                    places.append(np.vstack([place[:3], np.cumsum(place[3])]))
            if bodies:
                data = np.frombuffer(b"".join(bodies), np.uint8)
                doc, start, sizes, part = np.concatenate(places, axis=1)
                offset = np.cumsum(sizes) - sizes
                order = np.argsort(part, kind="stable")
                order = order[in_several(doc[order], part[order])[0]]  # other stretches have nothing to be compared with
                windows = sizes[order] - LENGTH + 1
                owner = np.repeat(order, windows)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
                hit = np.flatnonzero(repeated_windows(data, offset[owner] + step, doc[owner], part[owner]))
                if len(hit):
                    new = np.append(True, (hit[1:] != hit[:-1] + 1) | (owner[hit][1:] != owner[hit][:-1]))
                    a, b = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
                    settled.append(np.stack([doc[owner[a]], start[owner[a]] + step[a], start[owner[b]] + step[b] + LENGTH]))
            if settled:
                found = np.concatenate(settled, axis=1)
                found = found[:, np.lexsort((found[1], found[0], found[0] % buckets))]
                yield _batch([(int(part[0][0] % buckets), None, packed(*part)) for part in np.split(found, _groups(found[0] % buckets)[1:], axis=1)])

    def squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch, texts in text_blocks(batches):
            yield _batch([(i % buckets, squeeze.compress(t.encode("utf-8", "surrogatepass")), i.to_bytes(8, "little", signed=True))
                          for i, t in zip(batch.column("doc").to_pylist(), texts, strict=True)])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the ranges out of the texts; a bucket's ranges come before its texts."""
        for _, rows in by_bucket(batches):
            ranges, doc = [np.zeros((3, 0), np.int64)], None
            out = []
            for body, place in rows:
                if body is None:
                    ranges.append(unpacked(place, 3))
                    continue
                if doc is None:
                    doc, start, stop = np.concatenate(ranges, axis=1)
                    order = np.lexsort((start, doc))
                    doc, start, stop = doc[order], start[order], stop[order]
                i, data = int.from_bytes(place, "little", signed=True), zstandard.decompress(body)
                cut, last, spans, left = slice(*np.searchsorted(doc, [i, i + 1])), 0, 0, []
                for x, y in zip(start[cut].tolist(), stop[cut].tolist(), strict=True):
                    if x > last or not spans:
                        left.append(data[last:x])
                        spans += 1
                    last = max(last, y)
                rest = b"".join([*left, data[last:]])
                out.append((None if i == _NULL_ID else i, len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
                if len(out) == 1000:
                    yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, row, strict=True)) for row in out], schema=_RESULT)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, row, strict=True)) for row in out], schema=_RESULT)

    sent = docs.mapInArrow(cut, _ROWS)
    covered = sent.repartition(n, "bucket").sortWithinPartitions("bucket").mapInArrow(compared, _ROWS)
    both = covered.unionByName(docs.mapInArrow(squeezed, _ROWS))
    return both.repartition(n, "bucket").sortWithinPartitions("bucket", F.col("body").isNotNull()).mapInArrow(
        kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
