"""No row is lost or altered on load, lookups hold at size, and empty results can be read.

All files, rows and events here are made up for the tests.
"""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfstack.operators import ordered
from shelfstack.operators.tables import materialize
from shelfstack.plans import streams
from shelfstack.session import new_work_dir


def _landed(spark, tmp_path, names):
    rows = []
    for k, name in enumerate(names):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"transaction_id": str(k), "sku": "a"}) + "\n")
        rows.append((name.rsplit("/", 1)[-1], str(path), "wms", "2024-05-01 10:00:00"))
    df = spark.createDataFrame(rows, "file_name string, path string, source_system string, landed_at string")
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def test_lookups_equal_plain_windows_on_many_rows(spark):
    rows = spark.range(400_000).select(
        F.expr("if(id % 3 = 0, 0, id % 1000)").alias("k"), F.xxhash64("id").alias("t"), (F.col("id") % 97).alias("v"),
        (F.col("id") % 5 == 0).alias("flag"), F.repeat(F.lit("x"), 30).alias("extra"),
    )
    w = Window.partitionBy("k").orderBy("t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("k").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = {
        "prev_v": F.lag("v").over(w), "least": F.min("v").over(later), "n": F.coalesce(F.count_if("flag").over(before), F.lit(0)),
    }
    found = {
        "prev_v": ordered.previous_in_key(rows, ["k"], ["t"], ["v"]), "least": ordered.following_min(rows, ["k"], ["t"], "v", "least"),
        "n": ordered.running_count(rows, ["k"], ["t"], "flag", "n"),
    }
    for name, column in plain.items():
        want = rows.select("k", "t", column.cast("long").alias(name), "extra")
        got = found[name].select("k", "t", F.col(name).cast("long").alias(name), "extra")
        assert got.exceptAll(want).count() == 0 and got.count() == 400_000


def test_empty_partitioned_tables_can_be_read(spark):
    df = spark.createDataFrame([], "day date, n int")
    back = materialize(df, new_work_dir(spark, "empty"), partition_by=["day"])
    assert back.columns == ["n", "day"] and back.count() == 0


def _feed(spark, sf_small, payloads) -> str:
    """A folder of tables with a change feed of these payloads, one a minute."""
    root = new_work_dir(spark, "feed")
    for name in ("dim_warehouse", "dim_product"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    rows = [(k, 0, f"2024-12-01 10:{k:02}:00", p) for k, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "record_id long, shard int, arrival_ts string, payload string")
    df.withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp")).coalesce(1).write.parquet(f"{root}/cdc_feed.parquet")
    return root


def _event(qty: int, minute: int) -> str:
    return json.dumps({"op": "UPDATE", "sku": "zz-1", "wh": 1000, "qty": qty, "ts": f"2024-12-01T09:{minute:02}:00.000Z", "seq": minute})


def test_feeds_without_rejects_alerts_or_valid_events(spark, sf_small):
    healthy = _feed(spark, sf_small, [_event(500, 1), _event(600, 2)])
    assert streams.cdc_rejects(spark, healthy).count() == 0
    assert streams.low_stock_alerts(spark, healthy).count() == 0
    broken = _feed(spark, sf_small, ["{"])
    assert streams.dedupe_cdc_events(spark, broken).count() == 0
    assert streams.cdc_rejects(spark, broken).count() == 1


def test_a_redelivered_event_counts_once_in_the_kpis(spark, sf_small):
    root = _feed(spark, sf_small, [_event(500, 1), _event(500, 1), _event(40, 2)])
    (row,) = streams.cdc_kpis_hourly(spark, root).collect()
    assert (row["n_events"], row["n_update"], row["qty_total"]) == (2, 2, 540)
