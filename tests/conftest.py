"""Shared fixtures: one local Spark session, the test data folders and DuckDB helpers."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from clicklens.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and the odd copy; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        app_name="clicklens-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("user_visit_action", "user_info", "session_task"):
        path = os.path.join(base_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=repr)


def frame(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)
