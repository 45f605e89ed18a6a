"""Reading the source tables by path or by catalog name.

Tables are read with their fixed schema, resolved by column name, so a file
written with extra or reordered columns still loads, and Spark never has to
infer types. Parquet keeps the scan columnar: Catalyst prunes unused columns
and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicklens.schemas import ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA

ACTIONS_TABLE = "user_visit_action"
USERS_TABLE = "user_info"
TASKS_TABLE = "session_task"
# A ``base_dir`` that names a database of the session's catalog (or, alone, its current one and temporary views).
CATALOG_PREFIX = "catalog:"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``: ``name.parquet``, a file or a folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def catalog_name(base_dir: str, name: str) -> str:
    """The full name of a table in the catalog that ``base_dir`` stands for; a name with a database stays as it is."""
    database = base_dir.removeprefix(CATALOG_PREFIX)
    return f"{database}.{name}" if database and "." not in name else name


def _read(spark: SparkSession, base_dir: str, name: str, schema: StructType) -> DataFrame:
    if base_dir.startswith(CATALOG_PREFIX):
        return scan_catalog_table(spark, catalog_name(base_dir, name)).select(schema.names)
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw action log under its fixed 12-column schema."""
    return _read(spark, base_dir, ACTIONS_TABLE, ACTION_SCHEMA)


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw user dimension, copies included."""
    return _read(spark, base_dir, USERS_TABLE, USER_SCHEMA)


def read_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw analysis requests."""
    return _read(spark, base_dir, TASKS_TABLE, TASK_SCHEMA)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table by name from the session catalog: a temp view, or a Hive or other catalog table."""
    return spark.table(name)


def read_tasks_jdbc(
    spark: SparkSession, url: str, table: str = TASKS_TABLE, properties: dict[str, str] | None = None
) -> DataFrame:
    """The analysis requests from a relational table, cast to the fixed request schema.

    Request tables are small, so one JDBC partition reads them; lookups by id
    are pushed to the database as a WHERE clause by Spark's JDBC source.
    """
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in TASK_SCHEMA.fields])
