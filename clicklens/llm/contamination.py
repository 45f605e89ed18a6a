"""Benchmark passages inside documents, by size-partitioned MinHash containment search.

A document that holds 80 % of a test item's shingles must hold one of any 20 %
of them and one more. So each item is looked up by its least shingle hashes,
as many as its size class needs, among the shingles of all documents, however
long these are. Candidates are then checked by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import SHINGLE_WORDS
from clicklens.session import stored

CONTAINMENT = 0.8
#: Items of fewer words than a shingle are looked up as they are, if they have at least so many; one or two words prove nothing.
LEAST_WORDS = 3
#: A sketch of up to this many hashes (16 MB) is sent to every executor; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def words(text: str) -> Column:
    """The text's runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: str, hashed: bool, lengths: Sequence[int] = ()) -> Column:
    """Array of the text's shingles of five lower-case words, hashed or as text; fewer words make one shingle, none an empty array.

    ``lengths`` adds the text's runs of so many words.
    """

    def of(ws: Column) -> Column:
        def cut(n: int) -> Column:
            last = F.greatest(F.size(ws) - (n - 1), F.lit(1))
            return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(ws, i, n)) if hashed
                               else F.array_join(F.slice(ws, i, n), " "))

        every = F.concat(*[cut(n) for n in (SHINGLE_WORDS, *lengths)]) if lengths else cut(SHINGLE_WORDS)
        return F.when(F.size(ws) > 0, every).otherwise(F.array().cast("array<bigint>" if hashed else "array<string>"))

    return F.transform(F.array(words(text)), of)[0]  # binds the words once for all shingles


def item_sketches(items: DataFrame) -> DataFrame:
    """(item_id, hash): the least hashes of each item, by the upper size of its class of sizes (powers of two)."""
    hashes = F.array_sort(F.array_distinct(shingles("text", hashed=True)))
    sized = items.select("item_id", hashes.alias("hashes")).where(F.size("hashes") > 0)
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    needed = F.floor(largest * (1 - CONTAINMENT) + 1e-9).cast("int") + 1
    return sized.select("item_id", F.explode(F.slice("hashes", F.lit(1), needed)).alias("hash"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    Returns doc_id, item_id, n_shared and containment: the share, 0.8 or more,
    of the item's distinct 5-word shingles that stand in the document. An item
    of three or four words counts if they stand there in a row, a shorter one
    only if it is the whole document. Case
    and punctuation don't count. Texts that are null or without words match
    nothing; repeated rows give one pair each id. Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    sketches = stored(item_sketches(items), "sketches")
    count = F.size(words("text"))
    short = [n for [n] in items.where(count.between(LEAST_WORDS, SHINGLE_WORDS - 1)).select(count).distinct().collect()]
    small = sketches.count() <= BROADCAST_ROWS
    looked_up = docs.select("doc_id", F.explode(shingles("text", True, short)).alias("hash"))
    found = looked_up.join(F.broadcast(sketches) if small else sketches, "hash").select("doc_id", "item_id").distinct()
    candidates = stored(found, "candidates")
    wanted = items.select("item_id", F.array_distinct(shingles("text", hashed=False)).alias("wanted"))
    theirs = candidates.join(wanted, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "wanted")).alias("items"))
    present = docs.join(theirs, "doc_id").select("doc_id", "items", F.array_distinct(shingles("text", False, short)).alias("present"))
    shared = F.transform("items", lambda i: F.struct(
        i["item_id"].alias("item_id"), F.size(F.array_intersect(i["wanted"], "present")).alias("n_shared"), F.size(i["wanted"]).alias("n")))
    return (present.select("doc_id", F.explode(shared).alias("i"))
            .select("doc_id", "i.item_id", F.col("i.n_shared").cast("long").alias("n_shared"), (F.col("i.n_shared") / F.col("i.n")).alias("containment"))
            .where(F.col("containment") >= CONTAINMENT).dropDuplicates(["doc_id", "item_id"]))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    hit = stored(find_contamination(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
