"""A change log that is compacted while a stream appends to it.

The log is a table of micro-batches.  Compaction folds the finished batches
into a base with one record per key and switches readers to it in one step;
what the stream writes meanwhile stays in later batches, which readers add.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.operators.tables import materialize
from shelfstack.session import delete_own_path, path_exists, rename_path
from shelfstack.streaming import cdc
from shelfstack.streaming.sinks import BATCH_COLUMN, declare_table, read_table, write_batch

RECORD = "wh int, sku string, op string, qty int, ts timestamp, seq long, record_id long"


def log_consumer(raw_stream: DataFrame, log: str, checkpoint: str):
    """Append every decoded event to the log; a repeated batch replaces its own earlier attempt."""
    declare_table(raw_stream.sparkSession, log, RECORD)
    columns = cdc.KEY + ["op", "qty", "ts", "seq", "record_id"]

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(cdc.decode_cdc(batch).select(*columns), log, batch_id)

    return (
        raw_stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _base(spark: SparkSession, log: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base and the last batch in it; without one, None and -1."""
    folder = f"{log}/_compacted"
    if not path_exists(spark, folder):
        return None, -1
    # Of the partition column only folder names are read.
    upto = spark.read.schema(f"{RECORD}, upto long").parquet(folder).select("upto").agg(F.max("upto")).first()[0]
    return (None, -1) if upto is None else (spark.read.schema(RECORD).parquet(f"{folder}/upto={upto}"), upto)


def read_log(spark: SparkSession, log: str, upto: int | None = None) -> DataFrame:
    """The compacted base and all records written since, optionally only up to a batch."""
    base, last = _base(spark, log)
    tail = read_table(spark, log).where(F.col(BATCH_COLUMN) > last)
    if upto is not None:
        tail = tail.where(F.col(BATCH_COLUMN) <= upto)
    tail = tail.drop(BATCH_COLUMN)
    return tail if base is None else base.unionByName(tail)


def last_batch(spark: SparkSession, log: str) -> int:
    """The newest batch that has rows, -1 if none has."""
    newest = read_table(spark, log).agg(F.max(BATCH_COLUMN)).first()[0]
    return -1 if newest is None else newest


def compact(spark: SparkSession, log: str, as_of: str, upto: int | None = None) -> int:
    """Fold the log's batches up to ``upto`` into a new base; return the last batch in the base.

    Each key keeps its latest record, a deletion only for a day before
    ``as_of``.  Without ``upto`` the newest batch is left out, as a running stream
    may still be writing it.  The base is written aside and renamed when it is
    complete, so a stopped run changes nothing.  The folded batches' files stay
    for readers that have opened them.
    """
    _, done = _base(spark, log)
    upto = last_batch(spark, log) - 1 if upto is None else upto
    if upto <= done:
        return done
    kept = cdc.surviving_records(read_log(spark, log, upto), as_of)
    aside = f"{log}/_staged-{uuid.uuid4().hex}"
    if materialize(kept, aside).isEmpty():
        # All records are old deletions: readers still see them in the batches.
        delete_own_path(spark, aside)
        return done
    if not path_exists(spark, f"{log}/_compacted"):
        _make_folder(spark, f"{log}/_compacted")
    rename_path(spark, aside, f"{log}/_compacted/upto={upto}")
    return upto


def _make_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
