"""Stream plumbing: the action stream source, state locations and idempotent changelog tables.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key it changed. ``foreachBatch`` writes those rows to
``<table>/batch_id=N`` with overwrite, so a batch replayed after a failure
replaces its own rows and nothing is counted twice; the current result is
the latest row per key. Every ``FOLD_EVERY`` batches these rows are folded into
a snapshot, so a reader takes the newest snapshot and the few batches after it.
Spark's checkpoint holds the source offsets and the aggregation state, so a
restarted query continues where it stopped.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicklens.schemas import ACTION_SCHEMA
from clicklens.session import path_exists, qualified_path
from clicklens.sources.tables import CATALOG_PREFIX


FOLD_EVERY = 20


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_action_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw action table as a stream under its fixed schema.

    ``path`` is a folder that receives parquet files, or a single file. The
    file source watches folders or patterns, so a single file is given as a
    pattern that matches only itself. ``catalog:<table>`` reads a stored table
    of the session's catalog.
    """
    if path.startswith(CATALOG_PREFIX):
        reader = spark.readStream
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.table(path.removeprefix(CATALOG_PREFIX)).select(ACTION_SCHEMA.names)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def state_location(spark: SparkSession, output_dir: str, name: str) -> str:
    """Where a stream keeps its offsets and state: below ``spark.checkpoint.dir`` when set,
    else beside its output tables, on the same shared storage.

    The state belongs to the tables it feeds, so its folder is named after
    their location: a job writing elsewhere starts from the beginning
    instead of resuming another output's offsets.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        tag = hashlib.sha1(qualified_path(spark, output_dir).encode("utf-8")).hexdigest()[:16]
        return os.path.join(root, "clicklens-streams", tag, name)
    return os.path.join(output_dir, "_checkpoints", name)


class Changelog:
    """An append-only table of per-batch key updates; the latest row per key is the current value."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.path = path
        self.snapshot_path = f"{path}_folded"
        self.keys = list(keys)
        self.schema = StructType(schema.fields + [StructField("batch_id", LongType())])
        self.fold_every = fold_every
        self._folded: list[str] = []

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Store a batch's rows; a batch that runs again replaces them."""
        updates.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        if (batch_id + 1) % self.fold_every == 0:
            folder = os.path.join(self.snapshot_path, f"batch_id={batch_id}")
            self.latest(before=batch_id + 1).write.mode("overwrite").parquet(folder)
            self._folded.append(folder)
            if len(self._folded) > 2:  # readers may still be on the one before
                self._delete(self._folded.pop(0))

    def _delete(self, folder: str) -> None:
        """Delete a snapshot that this object wrote."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _newest_snapshot(self, before: int | None) -> int:
        """Batch id of the newest complete snapshot (-1: none), of batches before ``before`` if given."""
        if not path_exists(self.spark, self.snapshot_path):
            return -1
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.snapshot_path)
        folders = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        found = [f.getPath().toString() for f in folders if f.getPath().getName().startswith("batch_id=")]
        ids = {int(f.rpartition("=")[2]): f for f in found if path_exists(self.spark, f"{f}/_SUCCESS")}
        return max((i for i in ids if before is None or i < before), default=-1)

    def latest(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The current row per key (optionally as of batches before ``before``, for keys in ``only``)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).drop("batch_id")
        start = self._newest_snapshot(before)
        rows = self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch_id") > start)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if start >= 0:
            folded = self.spark.read.schema(self.schema).parquet(os.path.join(self.snapshot_path, f"batch_id={start}"))
            rows = rows.unionByName(folded.withColumn("batch_id", F.lit(start).cast("bigint")))
        if only is not None:
            rows = rows.join(only.select(*self.keys).distinct(), self.keys, "left_semi")
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
