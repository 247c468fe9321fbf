"""Stock alerts from new change events, right even if events arrive late.

A stream keeps the latest days of events for each warehouse and SKU.  A late
event changes what its neighbours are compared with, so every batch judges a
key's events again and publishes only what changed: alerts that are new, and
alerts that no longer hold.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfstack.functions.parsing import utc_date
from shelfstack.session import path_exists
from shelfstack.streaming import cdc
from shelfstack.streaming.sinks import declare_table, read_latest, upsert_batch

if TYPE_CHECKING:
    import pandas as pd

#: Days for which alerts are kept.
ALERT_DAYS = 7
#: How long a key's events stay in memory, in microseconds: one day more than alerts are kept.
MEMORY = (ALERT_DAYS + 1) * 86_400_000_000
ALERT_KEY = ["record_id", "alert_type"]
_ALERTS = "record_id long, alert_type string, wh int, sku string, qty int, ts timestamp, holds boolean"


def first_start(spark: SparkSession, folder: str, start: str) -> str:
    """Where a consumer began to read: ``start`` on its first run, and the same place ever after."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        spark.createDataFrame([(start,)], "start string").coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.schema("start string").parquet(folder).first()["start"]


def in_order(events: list[dict]) -> list[dict]:
    """Distinct events of one key by time, sequence (none first) and record; of copies the first record stays."""
    first: dict[tuple, dict] = {}
    for event in sorted(events, key=lambda e: e["record_id"]):
        first.setdefault((event["ts"], event["seq"], event["op"], event["qty"]), event)
    return sorted(first.values(), key=lambda e: (e["ts"], e["seq"] is not None, e["seq"] or 0, e["record_id"]))


def alerts_of(events: list[dict]) -> dict[tuple[int, str], dict]:
    """Alerts that a key's events raise, given in order: stock below the reorder level, and jumps from the level before."""
    found: dict[tuple[int, str], dict] = {}
    before: dict | None = None
    for event in events:
        if event["op"] != "DELETE":
            if event["qty"] < cdc.REORDER_LEVEL:
                found[event["record_id"], "LOW_STOCK"] = event
            if before is not None and before["op"] != "DELETE" and abs(event["qty"] - before["qty"]) > cdc.MAX_JUMP:
                found[event["record_id"], "ANOMALY"] = event
        before = event
    return found


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    import pandas as pd

    known = json.loads(state.get[0]) if state.exists else []
    events = in_order(known + [json.loads(text) for batch in batches for text in batch["event"]])
    old, new = alerts_of(known), alerts_of(events)
    # The last event before the remembered days stays too: later ones are compared with it.
    recent = sum(event["ts"] < events[-1]["ts"] - MEMORY for event in events)
    state.update((json.dumps(events[max(0, recent - 1) :]),))
    changed = [(k, e, True) for k, e in new.items() if k not in old] + [(k, e, False) for k, e in old.items() if k not in new]
    yield pd.DataFrame({
        "record_id": [k[0] for k, _, _ in changed], "alert_type": [k[1] for k, _, _ in changed],
        "wh": [key[0]] * len(changed), "sku": [key[1]] * len(changed), "qty": [e["qty"] for _, e, _ in changed],
        "micros": [e["ts"] for _, e, _ in changed], "holds": [holds for _, _, holds in changed],
    })


def alert_changes(events: DataFrame) -> DataFrame:
    """Alerts that appear or no longer hold with each batch of a stream of decoded events."""
    event = F.to_json(F.struct("record_id", F.unix_micros("ts").alias("ts"), "seq", "op", "qty"), {"ignoreNullFields": "false"})
    changes = events.select("wh", "sku", event.alias("event")).groupBy("wh", "sku").applyInPandasWithState(
        _judge, _ALERTS.replace("ts timestamp", "micros long"), "events string", "update", GroupStateTimeout.NoTimeout
    )
    return changes.withColumn("ts", F.timestamp_micros("micros")).select("record_id", "alert_type", "wh", "sku", "qty", "ts", "holds")


def alert_consumer(raw_stream: DataFrame, out: str, checkpoint: str, start: str):
    """Publish alerts on records that arrive at ``start`` or later to the table ``out``.

    Only the first run heeds ``start``; a later one goes on where the last one
    stopped.  A batch that is repeated after a failure replaces its first attempt.
    """
    spark = raw_stream.sparkSession
    declare_table(spark, out, _ALERTS)
    new = raw_stream.where(F.col("arrival_ts") >= F.lit(first_start(spark, f"{checkpoint}-start", start)).cast("timestamp"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, out, batch_id, ALERT_KEY)

    return (
        alert_changes(cdc.decode_cdc(new)).writeStream.foreachBatch(publish)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, out: str, as_of: str | None = None) -> DataFrame:
    """Alerts that hold, of the last ALERT_DAYS days before a date if one is given."""
    alerts = read_latest(spark, out, ALERT_KEY).where("holds").drop("holds")
    if as_of is not None:
        alerts = alerts.where(utc_date("ts") >= F.date_sub(F.lit(as_of).cast("date"), ALERT_DAYS))
    return alerts
