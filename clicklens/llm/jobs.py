"""The operators applied to the tables of a folder: one function per job, (spark, base_dir) -> DataFrame.

``base_dir`` holds ``documents.parquet`` (doc_id, text, lang, source,
n_chars), ``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet``
(item_id, text) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    contamination, fill_in_middle, fingerprints, language, near_duplicates, packing, personal_data, quality, repeats,
    secrets, spelling, toxicity, vector_search,
)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """Path of the byte-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(read(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack(read(spark, base_dir, "documents"), tokenizer or default_tokenizer())


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contamination.find_contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates.group_near_duplicates(read(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and the next document."""
    return fingerprints.compare_with_edits(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document."""
    return language.identify_languages(read(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeats.remove_repeats(read(spark, base_dir, "documents"))


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling.group_spellings(spelling.words_of(read(spark, base_dir, "documents")))


def nearest_vectors(spark: SparkSession, base_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """For every vector whose id is divisible by ``every``, the ``k`` others with the greatest inner product."""
    vectors = read(spark, base_dir, "embeddings")
    return vector_search.nearest(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def documents_with_moved_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document as rearranged for fill-in-the-middle training, and of the text restored from that."""
    moved = fill_in_middle.rearrange(read(spark, base_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
