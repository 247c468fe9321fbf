"""Idempotent sinks for ``foreachBatch``.

A micro-batch may be delivered again after a failure.  Each sink writes a
batch's rows into the ``batch_id`` partition with dynamic partition
overwrite, so a replay replaces its own earlier attempt and never adds rows
twice.  Readers of an upsert table take the latest batch per key.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstack.session import path_exists

BATCH_COLUMN = "batch_id"


def _schema_path(path: str) -> str:
    return f"{path}/_schema"


def declare_table(spark: SparkSession, path: str, schema: str | StructType) -> None:
    """Store a table's columns, so that it can be read before it has any rows."""
    if not path_exists(spark, f"{_schema_path(path)}/_SUCCESS"):
        columns = spark.createDataFrame([], schema).schema.json()
        spark.createDataFrame([(columns,)], "columns string").write.mode("overwrite").parquet(_schema_path(path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``.

    The first batch also stores the table's columns, so a table that has had
    only empty batches can be read.
    """
    declare_table(df.sparkSession, path, df.schema)
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a batch-partitioned table, with ``batch_id``; empty if no batch had any."""
    stored = spark.read.schema("columns string").parquet(_schema_path(path)).first()["columns"]
    schema = StructType.fromJson(json.loads(stored)).add(BATCH_COLUMN, "long")
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """All committed batches of a batch-partitioned table (optionally those before one)."""
    if not path_exists(spark, path):
        return None
    df = read_table(spark, path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def latest_by_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH_COLUMN)


# An upsert table writes a snapshot of its latest rows every this many batches.
SNAPSHOT_EVERY = 10


def _snapshots(path: str) -> str:
    return f"{path}/_snapshots"


def upsert_batch(df: DataFrame, path: str, batch_id: int, keys: list[str],
                 every: int = SNAPSHOT_EVERY) -> None:
    """Write a batch of changed rows; every ``every`` batches also snapshot the latest rows.

    Snapshots live beside the batches and are complete before any reader
    uses them, so a reader only ever needs the newest snapshot plus the
    batches after it, however long the stream has run.
    """
    write_batch(df, path, batch_id)
    if (batch_id + 1) % every == 0:
        spark = df.sparkSession
        latest = read_latest(spark, path, keys, upto=batch_id)
        snap = f"{_snapshots(path)}/upto={int(batch_id)}"
        latest.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").option(
            "compression", "zstd"
        ).parquet(snap)


def read_latest(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Latest row per key: the newest snapshot plus the batches written after it."""
    base = None
    since = -1
    if path_exists(spark, _snapshots(path)):
        snaps = spark.read.parquet(_snapshots(path))
        if upto is not None:
            snaps = snaps.where(F.col("upto") <= upto)
        newest = snaps.agg(F.max("upto")).first()[0]
        if newest is not None:
            since = int(newest)
            base = snaps.where(F.col("upto") == newest).drop("upto")
    batches = read_table(spark, path).where(F.col(BATCH_COLUMN) > since)
    if upto is not None:
        batches = batches.where(F.col(BATCH_COLUMN) <= upto)
    rows = batches if base is None else base.unionByName(batches.select(*base.columns))
    return latest_by_batch(rows, keys)
