"""Storing results as tables and the table lifecycle jobs.

Tables are Parquet datasets compressed with ZSTD.  A job never overwrites a
path it is reading: it writes a new location and switches to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARQUET_OPTIONS = {"compression": "zstd"}


def few_files(df: DataFrame, *columns: str) -> DataFrame:
    """Bring the rows of each partition together before a partitioned write.

    A partition then gets few, large files instead of one from every task.
    Spark splits a busy partition over several tasks and lets small ones share
    a task, by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.hint("rebalance", *columns)


def materialize(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    Reading back cuts the lineage: later steps start from the stored files,
    and a lost executor never forces the upstream plan to run again.  An empty
    result reads back as an empty table with the same columns.
    """
    writer = df.write.mode(mode).options(**PARQUET_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    inside = partition_by or []
    columns = [c for c in df.columns if c not in inside] + inside
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)
