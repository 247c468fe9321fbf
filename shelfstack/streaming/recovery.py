"""Snapshots of current stock, and recovery from the last one after a failure.

A snapshot belongs to a place in the change log: the time up to which records
had arrived.  It keeps every key's winning event, deletions included, so a
replay of later records can tell what is older than the snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.operators.tables import materialize
from shelfstack.streaming import cdc

#: Hours between snapshots, counted from midnight UTC.
SNAPSHOT_HOURS = 8
_VERSIONS = "wh int, sku string, op string, qty int, ts timestamp, seq long, record_id long"
_POSITION = "arrived_until timestamp, n_keys long, digest decimal(38,0)"


def last_snapshot_before(instant: str) -> str:
    """The newest snapshot time at or before an instant."""
    at = dt.datetime.fromisoformat(instant)
    return at.replace(hour=at.hour - at.hour % SNAPSHOT_HOURS, minute=0, second=0, microsecond=0).isoformat(" ")


def _arrived(log: DataFrame, after: object, until: str) -> DataFrame:
    """Decoded events that arrived after one time and up to another."""
    own = log.where(F.col("arrival_ts") <= F.lit(until).cast("timestamp"))
    return cdc.decode_cdc(own if after is None else own.where(F.col("arrival_ts") > F.lit(after).cast("timestamp")))


def _digest(versions: DataFrame) -> tuple[int, object]:
    return tuple(versions.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*versions.columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))).first())


def write_snapshot(log: DataFrame, until: str, path: str, previous: str | None = None) -> None:
    """Store current stock as it follows from the records that arrived up to ``until``.

    With a ``previous`` snapshot only the records after it are read.  The
    snapshot's place in the log is written last, so half a snapshot is never used.
    """
    spark = log.sparkSession
    if previous is None:
        versions = cdc.latest_per_key(_arrived(log, None, until))
    else:
        held, since = read_snapshot(spark, previous)
        versions = replay(held, log, since, until)
    stored = materialize(versions, f"{path}/stock")
    place = spark.createDataFrame([_digest(stored)], "n_keys long, digest decimal(38,0)")
    place.select(F.lit(until).cast("timestamp").alias("arrived_until"), "*").coalesce(1).write.parquet(f"{path}/position")


def read_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, dt.datetime]:
    """A snapshot's stock and its place in the log; raises RuntimeError if the stock is not what was written."""
    place = spark.read.schema(_POSITION).parquet(f"{path}/position").first()
    stock = spark.read.schema(_VERSIONS).parquet(f"{path}/stock")
    if _digest(stock) != (place["n_keys"], place["digest"]):
        raise RuntimeError(f"the snapshot at {path} is damaged")
    return stock, place["arrived_until"]


def replay(stock: DataFrame, log: DataFrame, after: object, until: str) -> DataFrame:
    """Apply the records that arrived after one time and up to another; applying them again changes nothing."""
    changes = _arrived(log, after, until).select(*stock.columns)
    return cdc.latest_per_key(stock.unionByName(changes)).select(*stock.columns)


def verify(recovered: DataFrame, *sources: DataFrame) -> None:
    """Raise RuntimeError unless the table has every key of its sources once, in a version that none of them beats."""
    order = F.struct("ts", "seq", "record_id")
    own = recovered.select(*cdc.KEY, order.alias("own"))
    if own.groupBy(*cdc.KEY).count().where("count > 1").limit(1).count():
        raise RuntimeError("the recovered stock has a key twice")
    for source in sources:
        newer = source.select(*cdc.KEY, order.alias("other")).join(own, cdc.KEY, "left").where("own is null or other > own")
        if newer.limit(1).count():
            raise RuntimeError("the recovered stock lacks changes")


def recover(log: DataFrame, snapshot: str, failed_at: str, path: str) -> DataFrame:
    """Restore a snapshot as the stock table at ``path`` and replay what arrived after it, until the failure.

    The table is checked before it is returned.
    """
    held, since = read_snapshot(log.sparkSession, snapshot)
    restored = materialize(held, f"{path}/restored")
    recovered = materialize(replay(restored, log, since, failed_at), f"{path}/stock")
    verify(recovered, restored, _arrived(log, since, failed_at))
    return recovered
