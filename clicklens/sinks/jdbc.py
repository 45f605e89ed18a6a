"""Appending result rows to relational tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_columns_for_jdbc(df: DataFrame) -> DataFrame:
    """Arrays joined to comma text, since relational targets usually have no array type."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), ",").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to ``table`` at ``url`` in batched inserts.

    Spark's JDBC writer sends ``batch_size`` rows per ``executeBatch`` and
    commits each write task as one transaction, so ``num_partitions`` bounds
    the number of concurrent connections. Any failed insert fails the job; no
    error is swallowed. Text is sent as Unicode strings.
    """
    out = text_columns_for_jdbc(df)
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    writer = (
        out.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
