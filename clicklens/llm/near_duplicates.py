"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Shingles of five words are weighted by their count in the document and their
rarity among all documents, where a group of copies counts about once. Improved consistent weighted sampling draws
samples that two documents share with a probability equal to their weighted
Jaccard similarity; bands of samples propose candidates, and the similarity of
each candidate pair is then computed from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import code_points, mix, shingle_hashes, summed_over_rows, text_blocks, word_hashes
from clicklens.session import stored

SIMILARITY = 0.8
BANDS = 14
SAMPLES_PER_BAND = 4
#: Greatest distance of similar texts, with room for rounding.
REACH = 1 - SIMILARITY + 1e-9
#: Room for rounding in sums of weights; no shingle weighs less than 0.05.
ROUNDING = 1e-3
#: Documents are counted by shingle in this many counters (512 x 512), whatever the number of shingles.
COUNTERS = 1 << 18
_DRAWS = 1 << 16
_DOCUMENTS = 1024  # per block, so that a document's number fits beside 54 bits of a hash


def counted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text (54-bit hashes), how often each occurs, and the number of them before each text."""
    codes, starts = code_points(texts)
    hashes, bounds = shingle_hashes(*word_hashes(codes, starts))
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    distinct, counts = np.unique(doc << np.uint64(54) | hashes >> np.uint64(10), return_counts=True)
    to = np.searchsorted(distinct, np.arange(len(texts), dtype=np.uint64) << np.uint64(54))
    return distinct & np.uint64((1 << 54) - 1), counts, np.append(to, len(distinct))


def small_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch, texts in text_blocks(batches):
        for i in range(0, len(texts), _DOCUMENTS):
            yield batch.slice(i, _DOCUMENTS), texts[i : i + _DOCUMENTS]


def plain_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys [text, BANDS] that two texts share the more likely, the more of their distinct shingles are the same; texts without shingles get 0."""
    full = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    if len(full):
        spread = np.random.default_rng(11).integers(0, 1 << 63, BANDS * SAMPLES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for i, factor in enumerate(spread):
            least = np.minimum.reduceat(shingles * factor, bounds[:-1][full])
            keys[full, i // SAMPLES_PER_BAND] = mix(keys[full, i // SAMPLES_PER_BAND] * np.uint64(31) + least)
    return keys


def copy_counts(docs: DataFrame) -> DataFrame:
    """(digest, copies): about how many rows hold a text or a near copy of it; texts without copies are left out.

    Near copies are the distinct texts of the largest bucket that a text falls
    into. Their number needs no weights, so it can come before the rarity.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in small_blocks(batches):
            shingles, _, bounds = counted_shingles(texts)
            keys = pa.array(plain_keys(shingles, bounds).view(np.int64).ravel())
            bands = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), keys)
            yield pa.record_batch([batch.column("digest"), bands], names=["digest", "bands"])

    texts = stored(docs.mapInArrow(keyed, "digest binary, bands array<long>").groupBy("digest").agg(
        F.count("*").alias("equal"), F.first("bands").alias("bands")), "plain")
    buckets = texts.select("digest", F.posexplode("bands").alias("band", "key")).where("key <> 0")
    sizes = buckets.groupBy("band", "key").agg(F.count("*").alias("near")).where("near > 1")
    near = buckets.join(sizes, ["band", "key"]).groupBy("digest").agg(F.max("near").alias("near"))
    return texts.join(near, "digest", "left").select(
        "digest", (F.col("equal") * F.coalesce("near", F.lit(1))).alias("copies")).where("copies > 1")


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by counter, from all documents.

    Each document counts by its share of its group of copies. Otherwise the
    text that a large group has in common would weigh less than the edits that
    set its members apart, and the group would fall apart.

    Shingles share counters, which bounds the rarity of any of them; one that
    stands in a notable share of the documents still stands out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total, n = np.zeros(COUNTERS), 0.0
        for batch, texts in small_blocks(batches):
            shingles, _, bounds = counted_shingles(texts)
            share = 1 / batch.column("copies").to_numpy()
            total += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), np.repeat(share, np.diff(bounds)), COUNTERS)
            n += share.sum()
        return np.vstack([total.reshape(512, 512), np.full((1, 512), n)])

    docs = docs.select("text", F.unhex(F.md5("text")).alias("digest"))
    shared = docs.join(copy_counts(docs), "digest", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    counts = summed_over_rows(shared, counted, (513, 512)).round(6)  # the order of adding shares doesn't matter then
    return (np.log1p(counts[512, 0] / np.maximum(counts[:512].ravel(), 1)) + 0.05).astype(np.float32)


def weights(shingles: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) * rarity[(shingles % np.uint64(COUNTERS)).astype(np.int64)]


def band_keys(shingles: np.ndarray, weight: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys [text, BANDS] that combine each band's samples; texts without shingles get 0."""
    rng = np.random.default_rng(7)
    rate = rng.gamma(2, 1, _DRAWS).astype(np.float32)
    level = np.log(rng.gamma(2, 1, _DRAWS)).astype(np.float32) - rate
    shift = rng.uniform(0, 1, _DRAWS).astype(np.float32)
    spread = rng.integers(0, 1 << 63, BANDS * SAMPLES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    full = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    if not len(full):
        return keys
    first, sizes, logs = bounds[:-1][full], np.diff(bounds)[full], np.log(weight)
    for i, factor in enumerate(spread):
        draw = (mix(shingles * factor) >> np.uint64(48)).astype(np.int64)  # each sample draws its own numbers for a shingle
        r, b = rate[draw], shift[draw]
        step = np.floor(logs / r + b)
        score = level[draw] - r * (step - b)
        lowest = np.flatnonzero(score == np.repeat(np.minimum.reduceat(score, first), sizes))
        one = lowest[np.searchsorted(lowest, first)]  # of equal scores, the least shingle
        sample = mix(shingles[one] + mix(step[one].astype(np.int64).astype(np.uint64)))
        keys[full, i // SAMPLES_PER_BAND] = mix(keys[full, i // SAMPLES_PER_BAND] * np.uint64(31) + sample)
    return keys


def weighed_shingles(texts: list[str], rarity: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, in ascending order, and their weights."""
    texts, parts = list(dict.fromkeys(texts)), []
    for i in range(0, len(texts), _DOCUMENTS):
        shingles, counts, bounds = counted_shingles(texts[i : i + _DOCUMENTS])
        weight = weights(shingles, counts, rarity)
        parts += [(shingles[a:b], weight[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return dict(zip(texts, parts, strict=True))


def similarities(left: list[str], right: list[str], rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: the sum of the lesser weights over that of the greater."""
    out, parts = np.zeros(len(left)), weighed_shingles([*left, *right], rarity)
    for i in range(len(left)):
        (a, x), (b, y) = parts[left[i]], parts[right[i]]
        at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
        common = b[at] == a if len(b) else np.zeros(len(a), bool)
        least = np.minimum(x[common], y[at[common]]).sum(dtype=np.float64)
        out[i] = least / max(x.sum(dtype=np.float64) + y.sum(dtype=np.float64) - least, 1e-9)
    return out


def with_both_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the texts of a and b as left and right.

    The pairs are written first. Spark then knows how many there are, and does not shuffle the texts for a few of them.
    """
    return (stored(pairs, "pairs").join(texts.withColumnsRenamed({"id": "a", "text": "left"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "right"}), "b"))


def compared(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(a, b, apart): the pairs (a, b) with the distance of their texts, 1 less their similarity."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in text_blocks(batches, "left"):
            apart = pa.array(1 - similarities(left, batch.column("right").to_pylist(), rarity))
            yield pa.record_batch([batch.column("a"), batch.column("b"), apart], names=["a", "b", "apart"])

    both = with_both_texts(pairs, texts).select("a", "b", "left", "right")
    return stored(both.mapInArrow(measured, "a long, b long, apart double"), "compared")


def components(links: DataFrame) -> DataFrame:
    """(id, root): the least id that each linked id is connected to.

    Every round points each id's neighbours at the least of them, first the
    greater and then the lesser neighbours, until nothing changes. The links
    end as stars around the roots.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now


def edits_between(first: tuple[np.ndarray, np.ndarray], text: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that gain or lose weight from ``first`` to ``text``, numbered apart for gain and loss, and by how much they do."""
    shingles, at = np.unique(np.concatenate([text[0], first[0]]), return_inverse=True)
    change = np.bincount(at, np.concatenate([text[1], -first[1]]), len(shingles))
    edited = np.flatnonzero(change)
    return shingles[edited] << np.uint64(1) | (change[edited] < 0).astype(np.uint64), np.abs(change[edited])


def edit_counters(edits: np.ndarray, first_id: int) -> np.ndarray:
    """The counter of each edit of the text ``first_id``."""
    return (mix(edits ^ mix(np.array([first_id]).astype(np.uint64) + np.uint64(1))) % np.uint64(COUNTERS)).astype(np.int64)


def joined_within_buckets(to_first: DataFrame, roots: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``roots`` after all links between texts that share a bucket.

    ``to_first`` has (a, b, apart): each text a with the first text b of a
    bucket it is in, and their distance. Only texts of different groups need
    comparing, and of two such texts one at least is outside the group of the
    bucket's first text: a stray. The texts of a bucket aren't all paired:
    similar ones share some of the edits that set them apart from the first
    text, so strays meet only texts with enough edits in common.

    Let E be the weight of a text's edits, W its whole weight and
    c = (1 - s) / (1 + s) for similarity s. Two texts are similar exactly if
    the edits they share weigh at least half the sum of their ``excess``,
    E - cW. When all texts list their edits in one order, rare ones first, both
    have that much weight left from the first edit they share. The last edits
    of a text can't be that first one and are left out: the other text's
    excess is at least this text's less 2cW / s, by the triangle inequality,
    and a stray's is more than c times the weight of the first text.
    """
    root, first_root = F.coalesce("root", "a"), F.coalesce("first_root", "b")
    members = (to_first.join(roots.withColumnRenamed("id", "a"), "a", "left")
               .join(roots.select(F.col("id").alias("b"), F.col("root").alias("first_root")), "b", "left")
               .select("a", "b", "apart", root.alias("root"), (root != first_root).alias("stray")).distinct())
    mixed = members.groupBy("b").agg(F.count("*").alias("texts"), F.max("stray").alias("strays")).where("strays and texts > 1")
    both = with_both_texts(members.join(mixed.select("b"), "b"), texts).select("a", "b", "apart", "root", "stray", "left", "right")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
        for batch, left in text_blocks(batches, "left"):
            right = batch.column("right").to_pylist()
            parts = weighed_shingles([*left, *right], rarity)
            yield batch, [(parts[x], parts[y], *edits_between(parts[y], parts[x])) for x, y in zip(left, right, strict=True)]

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(COUNTERS)
        for batch, found in edited(batches):
            for b, (*_, edits, _) in zip(batch.column("b").to_pylist(), found, strict=True):
                np.add.at(total, edit_counters(edits, b), 1)
        return total.reshape(512, 512)

    sharing = summed_over_rows(both, counted, (512, 512)).ravel().astype(np.float32)  # never too low for an edit
    c = (1 - SIMILARITY) / (1 + SIMILARITY)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in edited(batches):
            kept = []
            for b, stray, (text, first, edits, weight) in zip(
                    batch.column("b").to_pylist(), batch.column("stray").to_pylist(), found, strict=True):
                texts_with = sharing[edit_counters(edits, b)]
                order = np.argsort(texts_with, kind="stable")
                left, whole = weight[order][::-1].cumsum()[::-1], text[1].sum(dtype=np.float64)
                excess = weight.sum() - c * whole
                least = excess - c * whole / SIMILARITY
                if not stray:
                    least = max(least, (excess + c * first[1].sum(dtype=np.float64)) / 2)
                use = (left >= least - ROUNDING) & (texts_with[order] > 1)
                kept.append((edits[order][use].astype(np.int64), left[use], np.full(use.sum(), excess)))
            rows = pa.array(np.repeat(np.arange(len(kept)), [len(k[0]) for k in kept]))
            yield pa.record_batch([*(batch.column(n).take(rows) for n in ("a", "b", "apart", "root", "stray")),
                                   *(pa.array(np.concatenate(column)) for column in zip(*kept, strict=True))],
                                  names=["a", "b", "apart", "root", "stray", "edit", "left", "excess"])

    edits = stored(both.mapInArrow(
        listed, "a long, b long, apart double, root long, stray boolean, edit long, left double, excess double"), "edits")
    s, o = edits.where("stray").alias("s"), edits.alias("o")
    possible = [F.col("s.b") == F.col("o.b"), F.col("s.edit") == F.col("o.edit"), F.col("s.root") != F.col("o.root"),
                ~F.col("o.stray") | (F.col("s.a") < F.col("o.a")), F.abs(F.col("s.apart") - F.col("o.apart")) <= REACH,
                F.least("s.left", "o.left") >= (F.col("s.excess") + F.col("o.excess")) / 2 - ROUNDING]
    pairs = s.join(o, possible).select(F.least("s.a", "o.a").alias("a"), F.greatest("s.a", "o.a").alias("b")).distinct()
    links = compared(pairs, texts, rarity).where(F.col("apart") <= REACH).select("a", "b")
    if links.isEmpty():
        return roots
    return components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(links))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose weighted Jaccard similarity over 5-word shingles is ``SIMILARITY`` or more.

    Returns one row per input row: doc_id, group_id (the least doc_id of its
    group, its own if it is alone) and is_kept (whether it is that document).
    Equal texts form a group whatever their length, null and empty ones among
    them; a text of fewer than five words is similar only to texts of the same
    words. Rows of one doc_id count as one document, with the text that sorts
    first; a null doc_id stays alone and is kept. An empty table gives no rows.

    Equal texts are merged first. Within a band's bucket every text is
    compared with the bucket's first, and ``joined_within_buckets`` finds the
    links that this leaves out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rarity = shingle_rarity(docs)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in small_blocks(batches):
            shingles, counts, bounds = counted_shingles(texts)
            keys = band_keys(shingles, weights(shingles, counts, rarity), bounds)
            keys[np.diff(bounds) == 0] = 0
            flat = pa.array(keys.view(np.int64).ravel())
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"),
                                   pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), flat)],
                                  names=["doc_id", "digest", "bands"])

    named = docs.where("doc_id is not null").withColumn("digest", F.unhex(F.md5("text")))
    signatures = stored(named.mapInArrow(signed, "doc_id long, digest binary, bands array<long>"), "signatures")
    texts = stored(signatures.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "texts")
    buckets = texts.select("id", F.posexplode("bands").alias("band", "key")).where("key <> 0")
    heads = buckets.groupBy("band", "key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(heads, ["band", "key"]).select("id", "b").distinct(), "buckets")
    ids = stored(shared.select("id").distinct(), "ids")
    # Most texts share no bucket; only the others are sent to comparisons from here on.
    source = stored(docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi"), "compared-texts")
    to_first = compared(shared.where("id <> b").select(F.col("id").alias("a"), "b"), source, rarity)
    roots = joined_within_buckets(to_first, components(to_first.where(F.col("apart") <= REACH)), source, rarity)

    members = (signatures.select("doc_id", "digest").join(texts.select("digest", "id"), "digest")
               .join(roots, "id", "left").select("doc_id", F.coalesce("root", "id").alias("group_id")))
    members = members.groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return docs.select("doc_id").join(members, "doc_id", "left").select(
        "doc_id", "group_id", (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("group_id"))).alias("is_kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of the first document of every group, with all their columns; repeated rows of it collapse to one."""
    groups = group_near_duplicates(docs)
    kept = groups.where("is_kept and doc_id is not null").select("doc_id").distinct()
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi").select(
        docs.columns).unionByName(docs.where("doc_id is null"))
