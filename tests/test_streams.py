"""Change-feed and domain stream jobs.

Streaming consumers must reach the batch forms' results; domain streams are
compared with SQL; edge cases use small built rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfstack.plans import streams
from shelfstack.plans import streams_sql as sql
from shelfstack.sources.catalog import CDC_FEED, read_table
from shelfstack.streaming import cdc
from tests.oracle import assert_same_rows, normalized

SQL_CASES = [
    (streams.fulfillment_status, sql.FULFILLMENT_STATUS_SQL),
    (streams.fulfillment_by_warehouse_month, sql.FULFILLMENT_BY_WAREHOUSE_MONTH_SQL),
    (streams.match_deliveries, sql.MATCH_DELIVERIES_SQL),
    (streams.supplier_transit_stats, sql.SUPPLIER_TRANSIT_STATS_SQL),
    (streams.net_movements, sql.NET_MOVEMENTS_SQL),
    (streams.movement_dashboard, sql.MOVEMENT_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,query", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_domain_streams_match_sql(spark, data_dir, job, query, scale):
    root = os.path.join(data_dir, scale)
    assert assert_same_rows(job(spark, root), root, query) > 0


def _same(a, b):
    ra = sorted(normalized([tuple(r) for r in a.collect()]), key=repr)
    rb = sorted(normalized([tuple(r) for r in b.select(*a.columns).collect()]), key=repr)
    assert ra == rb


def test_stream_consumers_equal_batch_forms(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, root, CDC_FEED)
    decoded = cdc.decode_cdc(raw)
    _same(streams.decode_cdc(spark, root), decoded)
    _same(streams.cdc_rejects(spark, root), cdc.cdc_rejects(raw))
    _same(streams.dedupe_cdc_events(spark, root), cdc.first_copies(decoded))
    _same(streams.cdc_current_state(spark, root), cdc.current_state(decoded))
    _same(streams.cdc_kpis_hourly(spark, root), cdc.windowed_kpis(cdc.first_copies(decoded), "1 hour"))
    log = streams.cdc_event_log(spark, root)
    assert log.count() == decoded.count()
    assert log.select("record_id").distinct().count() == log.count()


def test_decoded_and_rejected_partition_the_feed(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, root, CDC_FEED)
    ok = cdc.decode_cdc(raw).select("record_id")
    bad = cdc.cdc_rejects(raw).select("record_id")
    assert ok.count() + bad.count() == raw.count()
    assert ok.intersect(bad).count() == 0


def _feed(spark, payloads):
    base = dt.datetime(2024, 11, 1)
    rows = [(i + 1, 0, base + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_id bigint, shard int, arrival_ts timestamp, payload string")


def test_reject_reasons_in_order(spark):
    feed = _feed(spark, [
        '{"op":"INSERT","sku":"S',
        '{"op":"UPSERT","sku":"a","wh":1,"qty":1,"ts":"2024-11-01T00:00:00.000Z"}',
        '{"op":"insert","sku":"a","wh":null,"qty":1,"ts":"2024-11-01T00:00:00.000Z"}',
        '{"op":"UPDATE","sku":"  ","wh":1,"qty":1,"ts":"2024-11-01T00:00:00.000Z"}',
        '{"op":"UPDATE","sku":"a","wh":1,"qty":1,"ts":"yesterday"}',
        '{"op":"UPDATE","sku":"a","wh":1,"ts":"2024-11-01T00:00:00.000Z"}',
        '{"op":"DELETE","sku":" A1 ","wh":"7","ts":"2024-11-01T00:00:00.000Z"}',
        '{"op":" delete ","sku":" A1 ","wh":7,"qty":"3","ts":"2024-11-01T00:00:00.000Z"}',
    ])
    reasons = dict(cdc.cdc_rejects(feed).select("record_id", "reason").collect())
    assert reasons == {1: "malformed", 2: "bad_op", 3: "missing_wh", 4: "missing_sku", 5: "bad_ts",
                       6: "missing_qty", 7: "missing_wh"}
    ok = cdc.decode_cdc(feed).collect()
    assert [(r.op, r.sku, r.wh, r.qty) for r in ok] == [("DELETE", "a1", 7, None)]


# Made-up histories of one key, as (operation, level, second of the event, sequence) in the order of arrival, and its stock.
HISTORIES = {
    "no history": ([], None),
    "one level": ([("INSERT", 12, 30, None)], 12),
    "an update of an unknown key puts it in stock": ([("UPDATE", 12, 30, None)], 12),
    "the newest event counts, not the last to arrive": ([("UPDATE", 21, 50, None), ("UPDATE", 22, 40, None)], 21),
    "of equal times the greatest sequence counts": ([("UPDATE", 21, 40, 9), ("UPDATE", 22, 40, 8)], 21),
    "an event without a sequence comes before one with": ([("UPDATE", 21, 40, -3), ("UPDATE", 22, 40, None)], 21),
    "of events that tie in both the last to arrive counts": ([("UPDATE", 21, 40, 1), ("UPDATE", 22, 40, 1)], 22),
    "a deleted key is out of stock": ([("INSERT", 12, 30, None), ("DELETE", None, 31, None)], None),
    "a late update does not revive a deleted key": ([("DELETE", None, 31, None), ("UPDATE", 12, 30, None)], None),
    "a key can come back": ([("DELETE", None, 31, None), ("INSERT", 0, 32, None)], 0),
}


@pytest.mark.parametrize("history,stock", HISTORIES.values(), ids=HISTORIES)
def test_current_stock_of_a_key(spark, history, stock):
    rows = [(k, op, "tea", 55, qty, dt.datetime(2024, 12, 3, 9, 0, second), seq) for k, (op, qty, second, seq) in enumerate(history)]
    events = spark.createDataFrame(rows, "record_id long, op string, sku string, wh int, qty int, ts timestamp, seq long")
    assert [r["qty"] for r in cdc.current_state(events).collect()] == ([] if stock is None else [stock])


def test_dedupe_keeps_first_copy(spark):
    p = '{"op":"UPDATE","sku":"A1","wh":1,"qty":3,"ts":"2024-11-01T10:00:00.000Z"}'
    feed = _feed(spark, [p, p, p.replace("A1", " a1 ")])
    rows = cdc.first_copies(cdc.decode_cdc(feed)).collect()
    assert [r.record_id for r in rows] == [1]


def test_anomaly_needs_a_live_previous_event(spark):
    feed = _feed(spark, [
        '{"op":"INSERT","sku":"A","wh":1,"qty":10,"ts":"2024-11-01T10:00:00.000Z"}',
        '{"op":"UPDATE","sku":"A","wh":1,"qty":200,"ts":"2024-11-01T10:01:00.000Z"}',
        '{"op":"DELETE","sku":"A","wh":1,"ts":"2024-11-01T10:02:00.000Z"}',
        '{"op":"INSERT","sku":"A","wh":1,"qty":500,"ts":"2024-11-01T10:03:00.000Z"}',
        '{"op":"UPDATE","sku":"A","wh":1,"qty":400,"ts":"2024-11-01T10:04:00.000Z"}',
    ])
    rows = cdc.anomaly_alerts(cdc.decode_cdc(feed)).orderBy("record_id").collect()
    assert [(r.record_id, r.prev_qty, r.jump) for r in rows] == [(2, 10, 190)]


def test_kpis_hourly_equal_sum_of_five_minute(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    decoded = cdc.decode_cdc(read_table(spark, root, CDC_FEED))
    five = cdc.windowed_kpis(cdc.first_copies(decoded), "5 minutes").groupBy(
        F.date_trunc("hour", "window_start").alias("window_start"), "wh"
    ).agg(*[F.sum(c).alias(c) for c in ["n_events", "n_insert", "n_update", "n_delete", "qty_total"]])
    hourly = cdc.windowed_kpis(cdc.first_copies(decoded), "1 hour").drop("window_end")
    assert hourly.exceptAll(five.select(*hourly.columns)).count() == 0


def test_closing_levels_of_a_day(spark):
    """The day's last event counts; a day that ends with a DELETE has none, nor has an unknown SKU."""
    hours = [(2, 6, "UPDATE", 31), (2, 23, "UPDATE", 17), (3, 1, "UPDATE", 40), (3, 2, "DELETE", None), (5, 12, "INSERT", 0)]
    rows = [(k, op, sku, 55, qty, dt.datetime(2024, 12, day, hour), None) for k, (day, hour, op, qty) in enumerate(hours) for sku in ("tea", "soap")]
    events = spark.createDataFrame(rows, "record_id long, op string, sku string, wh int, qty int, ts timestamp, seq long")
    products = spark.createDataFrame([(901, "TEA"), (902, "Tea")], "product_id int, sku string")
    got = {(r["snapshot_date"].day, r["product_id"]): r["level"] for r in cdc.closing_levels(events, products).collect()}
    assert got == {(2, 901): 17, (2, 902): 17, (5, 901): 0, (5, 902): 0}


def test_only_the_latest_version_of_a_movement_counts(spark):
    """Worked out by hand: an incomplete latest version takes its transaction out."""
    from shelfstack.streaming import domain

    rows = [
        (1, 1, 7, 70, "receipt", 9), (1, 2, 7, 70, "receipt", 5),  # corrected to 5
        (2, 1, 7, 70, "pick", 4), (2, 2, 7, 70, "pick", None),  # its quantity got lost
        (3, 1, 7, 70, "adjustment", -2), (4, 3, 7, 70, "pick", 1), (4, 2, 7, 71, "pick", 8),  # the newer one is on product 70
        (5, 1, 7, 72, "pick", 3), (5, 2, 7, 72, "transfer", 3), (None, 1, 7, 70, "receipt", 100),
    ]
    columns = "transaction_id long, version int, warehouse_id int, product_id int, transaction_type string, quantity int"
    other = [f"string(null) {c}" for c in ("source_file", "transaction_timestamp", "sku", "unit_price", "currency", "source_system", "batch_id")]
    typed = spark.createDataFrame(rows, columns).selectExpr("*", "version as ingestion_timestamp", *other)
    assert [tuple(r) for r in domain.net_movements(typed).collect()] == [(7, 70, 5, 1, -2, 2)]


def test_feed_without_valid_events_gives_empty_results(spark, tmp_path):
    """Also covers texts that hold more than one JSON object; all made up."""
    event = '{"op":"UPDATE","sku":"tea","wh":55,"qty":3,"ts":"2024-12-21T09:00:00.000Z"}'
    feed = _feed(spark, [event + " x", event + event, event + "," + event, "[" + event + "]", "", None, "{"])
    assert {r["reason"] for r in cdc.cdc_rejects(feed).collect()} == {"malformed"}
    root = str(tmp_path)
    feed.write.parquet(f"{root}/cdc_feed.parquet")
    spark.createDataFrame([], "warehouse_id int, warehouse_name string, region string").write.parquet(f"{root}/dim_warehouse.parquet")
    for job in (streams.cdc_event_log, streams.cdc_state_as_of, streams.compact_changelog, streams.cdc_kpis_hourly,
                streams.restock_alert_stream, streams.recover_stock_after_failover):
        assert job(spark, root).collect() == [], job.__name__
    assert {r["consumer"]: r["rows"] for r in streams.cdc_fan_out(spark, root).collect()} == dict.fromkeys(
        ["operational", "event_log", "state", "kpis_hourly"], 0
    )


def test_upsert_table_reads_the_same_with_snapshots(spark, tmp_path):
    from shelfstack.streaming.sinks import read_latest, upsert_batch

    path = str(tmp_path / "upserts")
    expected = {}
    for batch_id in range(7):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id, batch_id + 4)]
        for k, v in rows:
            expected[k] = v
        upsert_batch(spark.createDataFrame(rows, "k int, v int"), path, batch_id, ["k"], every=3)
    got = {r.k: r.v for r in read_latest(spark, path, ["k"]).collect()}
    assert got == expected
    assert {r.k: r.v for r in read_latest(spark, path, ["k"], upto=2).collect()} == {
        0: 0, 1: 11, 2: 22, 3: 23, 4: 24, 5: 25,
    }


def test_consumers_resume_from_checkpoints_across_many_batches(spark, data_dir, tmp_path):
    from shelfstack.plans import common
    from shelfstack.streaming import jobs
    from shelfstack.streaming.sinks import read_batches

    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, root, CDC_FEED)
    landing = str(tmp_path / "feed")
    # Six files in arrival order; the first three land before the first run.
    from pyspark.sql import Window

    cut = raw.withColumn("_f", F.ntile(6).over(Window.orderBy("record_id")))
    pieces = [cut.where(F.col("_f") == i).drop("_f") for i in range(1, 7)]
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    warehouses = common.warehouses(spark, root)

    def run_all():
        stream = jobs.read_feed_stream(spark, landing, max_files=1)
        jobs.run(jobs.operational_consumer(stream, f"{out}/ops", f"{cp}/ops", warehouses))
        jobs.run(jobs.state_consumer(jobs.read_feed_stream(spark, landing, max_files=1), f"{out}/state", f"{cp}/state"))
        jobs.run(jobs.event_log_consumer(jobs.read_feed_stream(spark, landing, max_files=1), f"{out}/log", f"{cp}/log"))

    for i, piece in enumerate(pieces[:3]):
        piece.coalesce(1).write.parquet(f"{landing}/part={i}")
    run_all()
    for i, piece in enumerate(pieces[3:], start=3):
        piece.coalesce(1).write.parquet(f"{landing}/part={i}")
    run_all()
    run_all()  # nothing new: a repeated run changes nothing

    decoded = cdc.decode_cdc(raw)
    events = read_batches(spark, f"{out}/ops/events").drop("batch_id")
    assert events.count() == decoded.count()
    assert events.select("record_id").distinct().count() == decoded.count()
    assert read_batches(spark, f"{out}/ops/events").select("batch_id").distinct().count() == 6
    _same(read_batches(spark, f"{out}/ops/deduped").drop("batch_id", "arrival_ts"), cdc.first_copies(decoded))
    _same(jobs.read_state(spark, f"{out}/state"), cdc.current_state(decoded))
    log = spark.read.parquet(f"{out}/log")
    assert log.count() == decoded.count() and log.select("record_id").distinct().count() == decoded.count()


def test_fan_out_consumers_each_reach_their_batch_result(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    decoded = cdc.decode_cdc(read_table(spark, root, CDC_FEED))
    got = {r.consumer: r.rows for r in streams.cdc_fan_out(spark, root).collect()}
    assert got == {
        "operational": cdc.first_copies(decoded).count(),
        "event_log": decoded.count(),
        "state": cdc.latest_per_key(decoded).count(),
        "kpis_hourly": cdc.windowed_kpis(cdc.first_copies(decoded), "1 hour").count(),
    }
