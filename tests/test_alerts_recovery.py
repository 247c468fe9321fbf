"""Alerts on new events and recovery from snapshots, on change events made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from shelfstack.streaming import alerts, cdc, jobs, recovery

FEED = "record_id long, shard int, arrival_ts timestamp, payload string"
START = dt.datetime(2024, 12, 1)


def _late_feed(spark, n=240):
    """Events of few keys over two days; a third arrives hours late, some arrive twice and some are broken."""
    rng = random.Random(12)
    rows = []
    for k in range(n):
        at = START + dt.timedelta(minutes=12 * k)
        stamp = at - dt.timedelta(hours=rng.choice([0, 0, 1, 7]), seconds=rng.choice([0, 30]))
        event = {"op": rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), "sku": f"s{rng.randint(1, 3)}", "wh": rng.randint(1, 2),
                 "qty": rng.choice([3, 9, 10, 120, 300]), "ts": stamp.isoformat(timespec="milliseconds") + "Z"}
        payload = rows[-5][3] if k % 17 == 16 else json.dumps(event)[: 20 if k % 29 == 28 else None]
        rows.append((k, 0, at, payload))
    return spark.createDataFrame(rows, FEED)


def _expected(feed) -> set[tuple]:
    """Alerts of the batch forms over all events at once."""
    events = cdc.first_copies(cdc.decode_cdc(feed))
    low = {(r["record_id"], "LOW_STOCK") for r in events.where("op <> 'DELETE' and qty < 10").collect()}
    return low | {(r["record_id"], "ANOMALY") for r in cdc.anomaly_alerts(events).collect()}


def test_alerts_follow_late_events_over_restarts(spark, tmp_path):
    feed, start = _late_feed(spark), START + dt.timedelta(hours=10)
    landing, out, checkpoint = str(tmp_path / "feed"), str(tmp_path / "alerts"), str(tmp_path / "checkpoint")

    def run(start):
        stream = jobs.read_feed_stream(spark, landing, max_files=1)
        jobs.run(alerts.alert_consumer(stream, out, checkpoint, start.isoformat(" ")))

    for part in range(4):
        feed.where(f"record_id >= {60 * part} and record_id < {60 * part + 60}").coalesce(1).write.parquet(f"{landing}/part={part}")
        if part in (1, 3):
            run(start + dt.timedelta(hours=part))  # the second run must not start anew
    got = alerts.read_alerts(spark, out)
    want = _expected(feed.where(F.col("arrival_ts") >= F.lit(start + dt.timedelta(hours=1))))
    assert {(r["record_id"], r["alert_type"]) for r in got.collect()} == want and got.count() == len(want) > 20
    run(start)
    assert alerts.read_alerts(spark, out).count() == len(want)
    assert alerts.read_alerts(spark, out, as_of="2024-12-10").where("ts < timestamp'2024-12-03'").count() == 0


def test_events_older_than_the_memory_still_serve_as_predecessors():
    day = 86_400_000_000
    event = lambda record, at, qty, op="UPDATE": {"record_id": record, "ts": at, "seq": None, "op": op, "qty": qty}
    known = alerts.in_order([event(3, 20 * day, 500), event(1, 0, 50), event(2, 0, 50)])
    assert [e["record_id"] for e in known] == [1, 3]
    assert set(alerts.alerts_of(known)) == {(3, "ANOMALY")}
    assert alerts.alerts_of([event(1, 0, 9), event(2, 1, 900, "DELETE"), event(3, 2, 900)]).keys() == {(1, "LOW_STOCK")}


def _stock(versions) -> dict:
    return {(r["wh"], r["sku"]): (r["op"], r["qty"], r["record_id"]) for r in versions.collect()}


def test_recovered_stock_equals_the_whole_log(spark, tmp_path):
    feed, root = _late_feed(spark), str(tmp_path)
    recovery.write_snapshot(feed, "2024-12-01 08:00:00", f"{root}/a")
    recovery.write_snapshot(feed, "2024-12-01 16:00:00", f"{root}/b", previous=f"{root}/a")
    recovery.write_snapshot(feed, "2024-12-01 16:00:00", f"{root}/c")
    held, since = recovery.read_snapshot(spark, f"{root}/b")
    assert _stock(held) == _stock(recovery.read_snapshot(spark, f"{root}/c")[0])
    recovered = recovery.recover(feed, f"{root}/b", "2024-12-02 09:30:00", f"{root}/new")
    whole = cdc.latest_per_key(cdc.decode_cdc(feed.where("arrival_ts <= timestamp'2024-12-02 09:30:00'")))
    assert _stock(recovered) == _stock(whole) != _stock(held)
    again = recovery.replay(recovered, feed, since, "2024-12-02 09:30:00")
    assert _stock(again) == _stock(recovered)


def test_damage_is_found_before_use(spark, tmp_path):
    feed, root = _late_feed(spark, 60), str(tmp_path)
    recovery.write_snapshot(feed, "2024-12-01 08:00:00", f"{root}/a")
    held, _ = recovery.read_snapshot(spark, f"{root}/a")
    with pytest.raises(RuntimeError, match="lacks changes"):
        recovery.verify(held.limit(1), held)
    with pytest.raises(RuntimeError, match="twice"):
        recovery.verify(held.union(held), held)
    held.limit(1).write.mode("append").parquet(f"{root}/a/stock")
    with pytest.raises(RuntimeError, match="damaged"):
        recovery.recover(feed, f"{root}/a", "2024-12-01 09:00:00", f"{root}/new")


def test_snapshots_are_taken_every_eight_hours():
    assert recovery.last_snapshot_before("2024-12-20 15:30:00") == "2024-12-20 08:00:00"
    assert recovery.last_snapshot_before("2024-12-20 16:00:00") == "2024-12-20 16:00:00"
