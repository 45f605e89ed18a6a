"""Loading the raw action log into a typed, day-partitioned table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators.actions import normalize_actions
from clicklens.schemas import ACTION_COLUMNS

TYPED_ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampNTZType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.ArrayType(T.LongType())),
        T.StructField("order_product_ids", T.ArrayType(T.LongType())),
        T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
        T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
    ]
)

ACTIONS_TABLE = "user_visit_action"
QUARANTINE_TABLE = "user_visit_action_quarantine"


def _replace_file_rows(df: DataFrame, path: str, by: list[str], files: set[str]) -> None:
    """Make ``df`` the stored rows of the given source files, in partitions of the columns ``by``.

    A dynamic overwrite leaves partitions in place that a file no longer fills,
    so these are overwritten by empty files of their own.
    """
    seen = Observation()
    place = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias(c) for c in by])
    (
        df.observe(seen, F.collect_set(place).alias("filled"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    filled = {tuple(p) for p in seen.get["filled"]}
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(place.alias("place")).distinct()
    for [old] in stored.collect():  # one small row per partition
        if old["source_file"] in files and tuple(old) not in filled:
            nothing = df.sparkSession.createDataFrame([], df.drop(*by).schema)
            nothing.write.mode("overwrite").parquet(os.path.join(path, *[f"{c}={old[c]}" for c in by]))


def ingest_actions(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Store typed actions with a session below ``output_dir``; quarantine the rest.

    The stored table is partitioned by ``date`` (an unreadable day lands in
    Spark's default partition for nulls), so later jobs prune days at the
    scan, and within a day by the input file. Writing replaces all rows of the
    same file, and only those: loading a file again adds nothing, a new version
    of it leaves none of its old rows, and a further file for a stored day
    removes nothing. Rows without a session id are written, raw and with a
    reason, to the quarantine table, by file as well. Returns the stored table.
    """
    # A file without rows is named by the plan only.
    files = {hashlib.sha1(f.encode()).hexdigest() for f in raw.inputFiles()}
    raw = raw.withColumn("source_file", F.sha1(F.input_file_name()))
    typed = normalize_actions(raw, keys=["source_file"])
    stored_path = os.path.join(output_dir, ACTIONS_TABLE)
    # Rebalancing by day keeps the file count per day small, and adaptive
    # execution splits a day far larger than the rest over several writers
    # (a plain repartition would give such a day one task).
    _replace_file_rows(typed.where(F.col("session_id").isNotNull()).hint("rebalance", "date"), stored_path, ["date", "source_file"], files)
    quarantined = raw.where(F.col("session_id").isNull()).select("source_file", *ACTION_COLUMNS, F.lit("null session_id").alias("reason"))
    _replace_file_rows(quarantined, os.path.join(output_dir, QUARANTINE_TABLE), ["source_file"], files)
    return spark.read.schema(TYPED_ACTION_SCHEMA).parquet(stored_path).select(*ACTION_COLUMNS)
