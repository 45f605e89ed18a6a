"""Exact search for the vectors with the greatest inner products, in blocks.

Queries and candidates are dealt over a grid: a cell holds one part of the
queries, which fits in memory, and reads one part of the candidates as a stream.
Each tile of a cell is one matrix product, from which every query takes its best
rows; the lists of a query are then merged as a tree, a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that a cell holds, as bytes of their matrix.
QUERY_BYTES = 64_000_000
TILE_QUERIES, TILE_ROWS = 512, 4096
#: Lists that one step of the tree merges.
FAN_IN = 16
_NONE = -(1 << 63)
_LISTS = pa.schema([("query_id", pa.int64()), ("list", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def whole_vectors(column: pa.ListArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of every component, shorter vectors followed by zeros, and which rows are usable."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.asarray(pc.list_flatten(column).to_numpy(zero_copy_only=False), np.float64)  # null components become NaN
    out = np.zeros((len(column), lengths.max(initial=0)))
    row = np.repeat(np.arange(len(column)), lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(flat * scale)
    return out, column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers held as floats, in the cheapest type that no partial sum can leave."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (queries, rows)]
    bound = longest[0] * longest[1] * 1.001
    if bound < 2**24:
        return (queries.astype(np.float32) @ rows.astype(np.float32).T).astype(np.int64)
    if bound < 2**50:
        return (queries @ rows.T).astype(np.int64)
    as_whole = np.frompyfunc(int, 1, 1)
    return as_whole(queries) @ as_whole(rows).T if width else np.zeros((len(queries), len(rows)), np.int64)


def tile_best(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of each row's ``k`` greatest scores, ties to the first column; ``own`` cells don't count."""
    n = scores.shape[1]
    order = scores * n + (n - 1 - np.arange(n))  # one number holds the score, then the place
    if order.dtype == object:
        order[own] = order.min(initial=0) - 1
        top = np.argsort(-order, axis=1)[:, :k]
    else:
        order[own] = _NONE
        top = np.argpartition(order, max(n - k, 0), axis=1)[:, max(n - k, 0):]
    best = np.take_along_axis(scores, top, axis=1)
    if best.dtype == object:  # beyond 64 bits: the nearest number that fits
        best = np.clip(best, _NONE + 1, -_NONE - 1).astype(np.int64)
    best[np.take_along_axis(own, top, axis=1)] = _NONE
    return top, best


def merged(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best entries of each row, best first, ties to the smaller id."""
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int = 10, scale: float = 1024.0, id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """For each query, the ``k`` candidates with the greatest inner product, without those of its own id.

    Components count as floor(scale * x). Vectors that are null, or hold a null
    or non-finite component, and rows without an id take no part. Of two
    vectors of unequal length, the shorter one is followed by zeros. Queries of
    one id are one query, with the least of their vectors; a repeated candidate
    counts each time. Returns query_id, rank (from 1), the candidate's id and
    the score; ties go to the smaller id. Either table may be empty.
    """
    shards = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = queries.where(F.col(id).isNotNull()).groupBy(F.col(id).cast("bigint").alias("id")).agg(F.min(vector).alias("vector"))
    size = queries.agg(F.sum(F.lit(8) * F.size("vector"))).first()[0] or 0
    groups = 1 + max(size, 0) // QUERY_BYTES

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.select("id", "vector", F.lit(False).alias("candidate"), part(groups).alias("group"), each(shards).alias("shard"))
    rows = candidates.where(F.col(id).isNotNull()).select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    rows = rows.select("id", "vector", F.lit(True).alias("candidate"), each(groups).alias("group"), part(shards).alias("shard"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best candidates of one cell; its queries come first."""
        held: list[tuple[np.ndarray, np.ndarray]] = []  # ids and vectors of at most TILE_QUERIES queries
        best: list[tuple[np.ndarray, np.ndarray]] = []
        shard = 0
        for batch in batches:
            for tile in (batch.slice(i, TILE_ROWS) for i in range(0, batch.num_rows, TILE_ROWS)):
                ids, kind = tile.column("id").to_numpy(), tile.column("candidate").to_numpy(zero_copy_only=False)
                vectors, usable = whole_vectors(tile.column("vector"), scale)
                shard = tile.column("shard")[0].as_py()
                new = np.flatnonzero(usable & ~kind)
                for chosen in (new[i : i + TILE_QUERIES] for i in range(0, len(new), TILE_QUERIES)):
                    held.append((ids[chosen], vectors[chosen]))
                    best.append((np.zeros((len(chosen), 0), np.int64),) * 2)
                chosen = np.flatnonzero(usable & kind)
                chosen = chosen[np.argsort(ids[chosen], kind="stable")]
                if not len(chosen):
                    continue
                for i, (asking, matrix) in enumerate(held):
                    own = asking[:, None] == ids[chosen]
                    top, scores = tile_best(inner_products(matrix, vectors[chosen]), own, k)
                    best[i] = merged(np.hstack([best[i][0], ids[chosen][top]]), np.hstack([best[i][1], scores]), k)
        for (asking, _), (ids, scores) in zip(held, best, strict=True):
            row, column = np.nonzero(scores != _NONE)
            yield pa.record_batch([asking[row], np.full(len(row), shard, np.int32), ids[row, column], scores[row, column]], schema=_LISTS)

    cells = asked.unionByName(rows).repartitionById(groups * shards, F.col("group") * shards + F.col("shard"))
    lists = cells.sortWithinPartitions("candidate").mapInArrow(searched, "query_id bigint, list int, id bigint, score bigint")
    left = shards
    while True:
        left = -(-left // FAN_IN)
        lists = lists.withColumn("list", F.floor(F.col("list") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "list").orderBy(F.col("score").desc(), "id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if left == 1:
            return lists.select("query_id", "rank", F.col("id").alias(id), "score")
        lists = lists.drop("rank")
