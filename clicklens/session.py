"""Spark session settings suited to the session jobs.

The jobs lean on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions (one crawler account can own a large
share of all rows) and turns a join into a broadcast join only after measuring
the smaller side at run time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Settings every clicklens job relies on; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Result tables are partitioned by task_id; a rerun replaces only its own task.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state beyond an executor's memory goes to its disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Session rollups collect small keyword and category sets per session. The
    # default switches the object hash aggregate to sorting after 128 keys per
    # task; a larger bound keeps partial aggregation hash-based, and Spark still
    # falls back to sorting (and spilling) beyond it.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "clicklens",
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings.

    ``master`` is left to spark-submit when None, which is what a cluster job wants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. It must be
    set by whoever runs the job; a machine-local default would not survive the
    loss of an executor on a cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back, which cuts its lineage.

    Spark knows the size of what it reads back, so it broadcasts a small table without being told.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full address of a path, the same from any working folder; catalog names stay as they are."""
    if path.startswith("catalog:"):
        return path
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


OUTPUT_DIR_CONF = "spark.clicklens.output.dir"


def default_output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables unless told otherwise.

    ``spark.clicklens.output.dir`` when set, else a ``clicklens`` folder in the
    session's warehouse location (shared storage on a cluster).
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/clicklens"
