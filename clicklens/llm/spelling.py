"""Grouping of spelling variants: rare words that are one letter away from a much more frequent one.

A word's letters, counted, are a binary vector (one dimension for each letter
and occurrence), and one inserted, deleted or replaced letter changes at most two
of its dimensions. The letters are dealt into three partitions; two changes leave
one of them as it was. Each word therefore gets one exact signature per
partition, variants share at least one, and an equi-join finds them. A signature
also holds the half of the word that the edit leaves alone, so that words of the
same letters in another order rarely meet. Every pair is then verified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import stored


#: Two changed dimensions can touch two partitions; the third is equal.
PARTITIONS = 3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Latin letters, with the accented ones of western European languages.
LETTERS = "A-Za-zÀ-ÿ"


def words_of(docs: DataFrame) -> DataFrame:
    """Every unbroken run of Latin letters in the whole texts, with A-Z in lower case: doc_id, word. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]+)"), 1)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def _letters(word: Column, partition: int) -> Column:
    """The word's letters in one partition, sorted: equal text for equal counts of each letter."""
    others = "".join(c for c in map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]) if ord(c) % PARTITIONS != partition)
    return F.array_join(F.array_sort(F.split(F.translate(word, others, ""), "")), "")


def _signatures(words: DataFrame, longer: bool) -> DataFrame:
    """Join keys of each word, as the shorter (or equally long) or as the longer word of a pair.

    ``base`` is the length of the shorter one. An edit leaves its first half
    or what follows that half as it was.
    """
    word, base = F.col("word"), F.length("word") - int(longer)
    head, tail = F.left(word, F.floor(base / 2)), F.right(word, base - F.floor(base / 2))
    keys = [
        F.struct(F.lit(i).alias("partition"), F.lit(end).alias("at_end"),
                 F.xxhash64(base, F.lit(i), F.lit(end), half, F.col("parts")[i]).alias("key"))
        for i in range(PARTITIONS) for end, half in ((False, head), (True, tail))
    ]
    parts = words.select("word", "n", F.array(*[F.xxhash64(_letters(word, i)) for i in range(PARTITIONS)]).alias("parts"))
    return parts.select("word", "n", "parts", head.alias("head"), F.lit(longer).alias("longer"), F.inline(F.array(*keys)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, in both directions.

    Returns word, n, near, near_n. A pair is taken from its first equal
    signature alone, so each direction gives one row.
    """
    own = _signatures(words, False)
    a, b = own.alias("a"), own.unionByName(_signatures(words, True)).alias("b")
    first = F.col("a.key") == F.col("b.key")
    for i in range(PARTITIONS - 1):
        first &= (F.col("a.partition") <= i) | (F.col("a.parts")[i] != F.col("b.parts")[i])
    first &= ~F.col("a.at_end") | (F.col("a.head") != F.col("b.head"))
    once = F.col("b.longer") | (F.col("a.word") < F.col("b.word"))
    same_place = (F.col("a.partition") == F.col("b.partition")) & (F.col("a.at_end") == F.col("b.at_end"))
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, first & once & same_place & one_edit)
    one, other = [(F.col(f"{x}.word"), F.col(f"{x}.n")) for x in "ab"]
    both = F.array(*[F.struct(x[0].alias("word"), x[1].alias("n"), y[0].alias("near"), y[1].alias("near_n"))
                     for x, y in ((one, other), (other, one))])
    return pairs.select(F.inline(both))


def group_spellings(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Assign every word to the form that it is a rare variant of.

    ``occurrences`` has one row per occurrence, with the text in ``word``.
    Words of fewer than ``min_letters`` code points or ``min_count``
    occurrences, and null words, are left out. A word's form is its most
    frequent near word (ties: the smallest in code-point order), if that is at
    least ``ratio`` times as frequent. Returns one row per word: word, form
    (null: none), root (the last form of the chain), n, n_near (near words)
    and form_n. No occurrences give no rows.
    """
    long_enough = occurrences.select("word").where(F.length("word") >= min_letters)
    words = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    grouped = near_words(words).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    grouped = stored(grouped.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.less")).alias("form_n")), "spellings")

    # Each form is ``ratio`` times as frequent as its variant, which bounds the chains; every join doubles the steps taken.
    links = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or min_count
    steps = int(math.log(most / min_count, ratio)) + 1 if ratio > 1 else most
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return grouped.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
