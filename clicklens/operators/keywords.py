"""Search keyword reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.cooccurrence import pieces_of
from clicklens.operators.ranking import top_k


def top_search_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keywords searched in the most sessions (then most searches, then by code point).

    Keywords compare exactly: case, spaces and Unicode form all count.
    """
    searches = actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    per_keyword = searches.groupBy(F.col("search_keyword").alias("keyword")).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("searches"),
    )
    order = [F.col("sessions").desc(), F.col("searches").desc(), F.col("keyword").asc()]
    return top_k(per_keyword, k, order).select("rank", "keyword", "sessions", "searches")


def keyword_click_categories(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Per searched keyword, the ``k`` categories clicked in the most sessions that searched it.

    A session's keywords and clicked categories are paired piece by piece, and
    equal pairs of pieces are counted before single pairs are formed: many
    small sessions merge, and a crawler's session is spread over all tasks.
    """
    pieces = (
        sessions.where((F.size("search_keywords") > 0) & (F.size("click_category_ids") > 0))
        .select(F.explode(pieces_of("search_keywords")).alias("keywords"), "click_category_ids")
        .select("keywords", F.explode(pieces_of("click_category_ids")).alias("categories"))
        .groupBy("keywords", "categories")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    pairs = (
        pieces.select("sessions", "categories", F.explode("keywords").alias("keyword"))
        .select("sessions", "keyword", F.explode("categories").alias("category_id"))
        .groupBy("keyword", "category_id")
        .agg(F.sum("sessions").alias("sessions"))
    )
    order = [F.col("sessions").desc(), F.col("category_id").asc()]
    return top_k(pairs, k, order, partition=["keyword"]).select("keyword", "rank", "category_id", "sessions")


def heavy_users(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most action rows, their sessions and their share of all rows.

    Null and 0 users are not ranked but count in the total. The total is an
    uncorrelated scalar subquery, computed once rather than joined to every row.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    per_user = (
        raw.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions"))
    )
    ranked = top_k(per_user, k, [F.col("actions").desc(), F.col("user_id").asc()])
    return ranked.select(
        "rank", "user_id", "actions", "sessions", (F.col("actions") / total).alias("share")
    )


def _plain_spelling(text: str) -> str:
    """The form that all spellings of a term share: folded case, single spaces between words, decomposed accents."""
    folded = unicodedata.normalize("NFD", text).casefold()
    return " ".join(unicodedata.normalize("NFD", folded).split())


def search_terms(actions: DataFrame) -> DataFrame:
    """Every searched keyword with the term it is a spelling of, and the sessions that searched either.

    Spellings of a term differ only in case, in white space around or between
    words, or in whether accented letters are composed. A term is named by its
    spelling with the most sessions (then the smallest by code point).

    Case folding has no built-in function, so it runs in Python, once per distinct keyword.
    """

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(_plain_spelling)

    searches = actions.where(F.col("search_keyword").isNotNull()).select(F.col("search_keyword").alias("keyword"), "session_id").distinct()
    keywords = searches.groupBy("keyword").agg(F.count("session_id").alias("sessions")).withColumn("plain", plain("keyword"))
    per_term = searches.join(keywords.select("keyword", "plain"), "keyword").groupBy("plain").agg(
        F.count_distinct("session_id").alias("term_sessions"))
    most_used = Window.partitionBy("plain").orderBy(F.col("sessions").desc(), "keyword")
    return keywords.withColumn("term", F.first("keyword").over(most_used)).join(per_term, "plain").select(
        "keyword", "term", "sessions", "term_sessions")
