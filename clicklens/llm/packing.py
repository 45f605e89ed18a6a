"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents are tokenised and cut into full sequences and one remainder. The
numbers of remainders of each length, a table of fixed size, decide which
multisets of lengths share a sequence: a subset-sum over bitsets finds the
fill closest to the capacity, and the pattern is repeated as often as the
counts allow. Spark then deals every remainder its place by its rank among the
remainders of its length.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import stored


CAPACITY = 2048
END_ID = 1
SALTS = 1024
#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs of white space as that pattern knows it.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
LONG_SPACE = 100_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@functools.lru_cache(maxsize=1)
def load_encoding(definition: str) -> tiktoken.Encoding:
    """Byte-level BPE encoder with the ids of a ``tokenizers`` JSON definition.

    Such a file writes bytes as printable characters: printable Latin-1
    characters stand for themselves and the other bytes follow from U+0100 on.
    """
    table = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in table["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in table["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Ids of a whole text as little-endian 32-bit bytes.

    White space before a visible character is a token run of its own but for its
    last character. A very long text is cut there after long runs, which would
    otherwise pass the limit of the pattern's search.
    """
    cuts = [0, len(text)]
    if len(text) > LONG_SPACE:
        ends = [run.end() for run in re.finditer(SPACE, text) if run.end() - run.start() > LONG_SPACE]
        specials = tuple(encoding.special_tokens_set)
        cuts[1:1] = [end - 1 for end in ends if end < len(text) and not text.startswith(specials, end)]
    return b"".join(encoding.encode_to_numpy(text[a:b], allowed_special="all").astype("<u4", copy=False).tobytes()
                    for a, b in itertools.pairwise(cuts))


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids (with the end id) into full sequences and a remainder; see ``PIECES`` for the columns."""
    [row] = docs.sparkSession.read.text(tokenizer, wholetext=True).collect()  # one file, a few MB
    definition = docs.sparkSession.sparkContext.broadcast(row[0])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(encoding, text.as_py() or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                rows += [(doc_id, s, min(capacity, n - s), zlib.crc32(ids[4 * s : 4 * (s + capacity)]), n)
                         for s in range(0, n, capacity)]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` without passing it.

    Bit s of the bitset says that a sum s can be made. Lengths enter from long
    to short, doubled up to their count, until ``room`` itself is reached;
    the steps are then undone one by one to read off the counts.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & mask
            left -= times
            times *= 2
        if sums >> room & 1:
            break
    reached, used = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> reached & 1:
            used[length] = used.get(length, 0) + times
            reached -= length * times
    return used


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for all pieces: rows (length, first rank, end rank, first sequence, repeats, offset), sorted.

    The longest length left opens a sequence, ``closest_fill`` completes it, and
    the pattern is repeated while its lengths last. The number of rows depends
    on the capacity, not on the number of pieces.
    """
    counts, ranks, rows, sequence = dict(counts), {}, [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = closest_fill(counts, capacity - longest)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        repeats = min(counts[n] // times for n, times in pattern.items())
        offset = 0
        for length, times in sorted(pattern.items(), reverse=True):
            rank = ranks.get(length, 0)
            rows.append((length, rank, rank + times * repeats, sequence, repeats, offset))
            ranks[length] = rank + times * repeats
            offset += length * times
            counts[length] -= times * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE definition. Each document
    ends with id 1; a null or empty text has that id alone. Repeated rows are
    packed once each. Returns one row per piece: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset. An empty table gives no rows.
    """
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).alias("salt")
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity).select("*", salt), "pieces")
    groups = stored(pieces.groupBy("length", "salt").count(), "piece-counts")  # at most capacity x SALTS rows
    counts = {r[0]: r[1] for r in groups.groupBy("length").agg(F.sum("count")).collect()}  # at most capacity rows
    plan = packing_plan(counts, capacity)
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    first = groups.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "doc_tokens", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1)
              .join(first, ["length", "salt"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("first")).alias("rank")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = plan[:, 0] * (1 << 50) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            n, start, _, sequence, repeats, offset = plan[np.searchsorted(order, length * (1 << 50) + rank, "right") - 1].T
            turn = rank - start
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence + turn % repeats), pa.array(offset + turn // repeats * n)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(placed, PIECES + ", sequence_id long, offset long")
