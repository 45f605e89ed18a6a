"""Day-by-day maintenance of a stored session table.

The table keeps one partial rollup per session and stored day, in one folder
per day. A day whose rows have changed is rolled up again and replaces its own
folder, whatever the order in which days arrive; the sessions are the merge of
their days. So no row is lost or counted twice when a day is replayed, gets
new rows, has rows corrected or withdrawn, or arrives late.
"""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators.actions import date_range_condition, normalize_actions
from clicklens.operators.sessions import merge_session_partials, session_day_partials
from clicklens.schemas import ACTION_COLUMNS
from clicklens.session import path_exists

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("step_length", T.LongType()),
        T.StructField("search_keywords", T.ArrayType(T.StringType())),
        T.StructField("click_category_ids", T.ArrayType(T.LongType())),
        T.StructField("checksum", T.DecimalType(38, 0)),
        T.StructField("date", T.DateType()),
    ]
)

# What tells whether an input file is the one read before.
FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]
FILE_CHECKSUM_SCHEMA = "file_path string, file_size long, file_modification_time timestamp, date date, rows long, checksum decimal(38,0)"


def read_day_partials(spark: SparkSession, path: str) -> DataFrame:
    """The stored partial rollups (none when nothing is stored yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return spark.read.schema(PARTIAL_SCHEMA).parquet(path)


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored sessions: one row each, merged from their days."""
    return merge_session_partials(read_day_partials(spark, path))


def _checksums(raw_actions: DataFrame, keys: list[str]) -> DataFrame:
    """Number and checksum of the rows with a session, by ``keys`` and day; their order doesn't matter.

    A hash passes over nulls, so the places of a row's nulls are hashed as well.
    """
    row = F.xxhash64(*ACTION_COLUMNS, *[F.col(c).isNull() for c in ACTION_COLUMNS])
    log = normalize_actions(raw_actions.withColumn("row_hash", row), keys=["row_hash", *keys])
    hashed = F.when(F.col("session_id").isNotNull(), F.col("row_hash").cast("decimal(28,0)"))
    return log.groupBy(*keys, "date").agg(F.count(hashed).alias("rows"), F.sum(hashed).alias("checksum"))


def _read_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], FILE_CHECKSUM_SCHEMA)
    return spark.read.schema(FILE_CHECKSUM_SCHEMA).parquet(path)


def day_checksums(spark: SparkSession, raw_actions: DataFrame, seen_path: str) -> dict[date, tuple[int, Decimal]]:
    """Number and checksum of the log's rows with a session, by readable day.

    The sums of each input file are kept at ``seen_path``, so only files that are
    new, or have another size or time than before, are read. A log that doesn't
    come straight from files, such as a view, is read whole.
    """
    try:
        files = raw_actions.select(*[F.col(f"_metadata.{c}") for c in FILE_COLUMNS]).distinct()
    except AnalysisException:
        sums = _checksums(raw_actions, [])
    else:
        seen = _read_file_checksums(spark, seen_path)
        unseen = [r[0] for r in files.join(seen, FILE_COLUMNS, "left_anti").select("file_path").collect()]  # names only
        if unseen:
            fresh = raw_actions.where(F.col("_metadata.file_path").isin(unseen))
            fresh = fresh.select(*ACTION_COLUMNS, *[F.col(f"_metadata.{c}") for c in FILE_COLUMNS])
            _checksums(fresh, FILE_COLUMNS).write.mode("append").parquet(seen_path)
        sums = _read_file_checksums(spark, seen_path).join(files, FILE_COLUMNS, "left_semi").dropDuplicates([*FILE_COLUMNS, "date"])
    days = sums.where(F.col("date").isNotNull() & (F.col("rows") > 0)).groupBy("date").agg(F.sum("rows"), F.sum("checksum"))
    return {day: (rows, checksum) for day, rows, checksum in days.collect()}  # one small row per day


def merge_day(spark: SparkSession, raw_actions: DataFrame, day: date, table_path: str, checksum: Decimal | None = None) -> None:
    """Roll up the raw rows stored on ``day`` and put them in the day's folder, with the checksum of the day's rows.

    The day is selected on the stored text, which parquet can push into the
    scan and use to skip row groups of other days. A day without rows leaves an
    empty folder. Without a checksum, the next update rolls the day up again.
    """
    day_rows = normalize_actions(raw_actions.where(date_range_condition(F.col("date"), day, day)))
    partials = session_day_partials(day_rows).drop("date").withColumn("checksum", F.lit(checksum).cast("decimal(38,0)"))
    partials.write.mode("overwrite").parquet(os.path.join(table_path, f"date={day.isoformat()}"))


def merge_session_rollup_by_date(
    spark: SparkSession, raw_actions: DataFrame, output_dir: str, table: str = "session_rollup_by_date"
) -> DataFrame:
    """Bring every readable day of the log and of the table up to date, in ascending order; return the sessions.

    A session's steps are its rows, so a day is current when its stored steps
    and checksum equal those of the log's rows of that day. Such days are
    skipped: a rerun or a resumed run only does the remaining work, and reads no
    row of a log whose files are unchanged. Days that the log no longer holds are emptied.
    """
    table_path = os.path.join(output_dir, table)
    expected = day_checksums(spark, raw_actions, f"{table_path}_files")
    days = read_day_partials(spark, table_path).groupBy("date").agg(F.sum("step_length"), F.max("checksum"))
    stored = {day: (steps, checksum) for day, steps, checksum in days.collect()}
    for day in sorted(expected.keys() | stored.keys()):
        if stored.get(day) != expected.get(day):
            merge_day(spark, raw_actions, day, table_path, expected.get(day, (0, None))[1])
    return read_session_table(spark, table_path)
