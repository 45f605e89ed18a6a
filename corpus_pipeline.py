"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; its result
is written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm import contamination, near_duplicates, packing, personal_data, quality
from clicklens.llm.jobs import default_tokenizer, read
from clicklens.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, read(spark, base_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return contamination.without_contamination(docs, read(spark, base_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every piece of every document its place in the training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("contamination", drop_contaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is that of the last stage."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name}")
    return docs
