"""Log compaction, open deliveries, live stock and warehouse room, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from shelfstack.operators import holdings, live_stock
from shelfstack.plans import streams, streams_sql
from shelfstack.session import new_work_dir
from shelfstack.streaming import cdc, changelog, domain, jobs
from tests.oracle import assert_same_rows

AS_OF = "2025-01-01 00:00:00"
JOBS = [
    (streams.overdue_deliveries, streams_sql.OVERDUE_DELIVERIES_SQL),
    (streams.reconcile_live_stock, streams_sql.RECONCILE_LIVE_STOCK_SQL),
    (streams.stockout_before_delivery, streams_sql.STOCKOUT_BEFORE_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,query", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, sf_mid, job, query):
    assert assert_same_rows(job(spark, sf_mid), sf_mid, query) > 0


def _land(spark, feed, first, changes):
    """Land one more file of made-up change events: (op, sku, quantity, time)."""
    rows = [
        (first + k, 0, dt.datetime(2024, 12, 31), json.dumps({"op": op, "sku": sku, "wh": 1, "qty": qty, "ts": f"{ts}Z"}))
        for k, (op, sku, qty, ts) in enumerate(changes)
    ]
    spark.createDataFrame(rows, "record_id long, shard int, arrival_ts timestamp, payload string").coalesce(1).write.mode("append").parquet(feed)


def test_log_is_compacted_while_a_stream_appends(spark):
    work = new_work_dir(spark, "log_test")
    feed, log = f"{work}/feed", f"{work}/log"

    def follow():
        jobs.run(changelog.log_consumer(jobs.read_feed_stream(spark, feed), log, f"{work}/checkpoint"))
        return {(r["sku"], r["op"], r["qty"]) for r in changelog.read_log(spark, log).collect()}

    _land(spark, feed, 0, [("INSERT", "a", 5, "2024-12-01T00:00:00"), ("UPDATE", "a", 6, "2024-12-02T00:00:00"),
                           ("INSERT", "b", 1, "2024-12-01T00:00:00"), ("DELETE", "b", 0, "2024-12-03T00:00:00"),
                           ("DELETE", "c", 0, "2024-12-31T12:00:00")])
    assert len(follow()) == 5
    assert changelog.compact(spark, log, AS_OF) == -1  # the only batch may still be written
    assert changelog.compact(spark, log, AS_OF, upto=0) == 0
    # Deletions carry no quantity once decoded.
    compacted = {("a", "UPDATE", 6), ("c", "DELETE", None)}
    assert follow() == compacted
    # A late event of the stream loses against the base, a newer one wins.
    _land(spark, feed, 10, [("UPDATE", "a", 9, "2024-12-01T12:00:00"), ("INSERT", "c", 3, "2024-12-31T13:00:00")])
    assert follow() == compacted | {("a", "UPDATE", 9), ("c", "INSERT", 3)}
    before = sorted(cdc.current_state(changelog.read_log(spark, log)).collect())
    assert changelog.compact(spark, log, AS_OF, upto=1) == changelog.compact(spark, log, AS_OF, upto=1) == 1
    assert follow() == {("a", "UPDATE", 6), ("c", "INSERT", 3)}
    assert sorted(cdc.current_state(changelog.read_log(spark, log)).collect()) == before


def test_empty_log_stays_readable(spark):
    work = new_work_dir(spark, "log_test")
    _land(spark, f"{work}/feed", 0, [("NONE", "a", 5, "2024-12-01T00:00:00")])
    jobs.run(changelog.log_consumer(jobs.read_feed_stream(spark, f"{work}/feed"), f"{work}/log", f"{work}/checkpoint"))
    assert changelog.compact(spark, f"{work}/log", AS_OF, upto=0) in (-1, 0)
    assert changelog.read_log(spark, f"{work}/log").count() == 0


def test_open_deliveries_and_usual_times(spark):
    def day(d):
        return dt.datetime(2024, 12, d)

    events = spark.createDataFrame([
        (1, 1, 7, 1, "shipment", day(1), 10), (2, 1, 7, 1, "receipt", day(3), 10),  # took two days
        (3, 2, 7, 2, " Shipment", day(30), None), (3, 2, 7, 2, " Shipment", day(30), None),  # two days on its way
        (4, 3, 7, 1, "shipment", day(20), 5), (5, 3, 7, 1, "shipment", day(25), 6),  # shipped twice, late
        (6, 4, 8, 1, "shipment", day(1), 5),  # a supplier without any receipt
        (7, 5, 7, 1, "receipt", day(1), 5), (8, 5, 7, 1, "shipment", day(2), 5),  # settled, though stamped the wrong way round
        (9, 6, 7, 1, "shipment", day(5), 5), (10, 6, 7, 1, "receipt", dt.datetime(2025, 1, 2), 5),  # received after the day
    ], "event_id long, delivery_id long, supplier_id int, warehouse_id int, kind string, ts timestamp, quantity int")
    suppliers = spark.createDataFrame([(7, "Seven")], "supplier_id int, supplier_name string")
    got = domain.overdue_deliveries(domain.delivery_progress(events, AS_OF), domain.match_deliveries(events), suppliers, AS_OF)
    assert {(r["delivery_id"], r["supplier_name"], r["shipped_qty"], r["waiting_days"], r["usual_days"], r["is_overdue"]) for r in got.collect()} == {
        (2, "Seven", None, 2.0, 2.0, False), (3, "Seven", 5, 12.0, 2.0, True), (4, None, 5, 31.0, None, None), (6, "Seven", 5, 27.0, 2.0, True),
    }


POSITIONS = "warehouse_id int, product_id int, snapshot_date date, quantity_on_hand decimal(18,2), unit_cost decimal(18,4)"


def test_room_is_judged_on_days_without_activity_too(spark):
    day = dt.date
    positions = spark.createDataFrame([
        (1, 1, day(2024, 9, 10), Decimal(40), None), (1, 2, day(2024, 9, 12), Decimal(-5), None),
        (1, 1, day(2024, 11, 20), Decimal(10), None), (1, 2, day(2024, 11, 25), Decimal(90), None),
        (2, 1, day(2024, 12, 9), Decimal(-1), None), (3, 1, day(2024, 12, 9), Decimal(1), None),
    ], POSITIONS)
    warehouses = spark.createDataFrame([(1, Decimal(80)), (2, Decimal(0))], "warehouse_id int, capacity decimal(18,2)")
    got = [tuple(r) for r in holdings.capacity_use(positions, warehouses, "2024-12-01").drop("capacity").orderBy("warehouse_id", "month").collect()]
    assert got == [
        (day(2024, 9, 1), 1, 40, day(2024, 9, 10), 40, 50.0),
        (day(2024, 10, 1), 1, 40, day(2024, 10, 1), 40, 50.0),
        (day(2024, 11, 1), 1, 100, day(2024, 11, 25), 100, 125.0),
        (day(2024, 12, 1), 1, 100, day(2024, 12, 1), 100, 125.0),
        (day(2024, 12, 1), 2, 0, day(2024, 12, 1), 0, None),
    ]


def test_only_differing_stock_is_listed(spark):
    live = spark.createDataFrame([(1, 1, 5), (1, 2, 0), (1, 3, 7), (1, 4, 2)], "warehouse_id int, product_id int, live_qty int")
    day = dt.date
    book = spark.createDataFrame([
        (1, 1, day(2024, 1, 1), Decimal(9), Decimal(2)), (1, 1, day(2024, 1, 2), Decimal(4), None),
        (1, 3, day(2024, 1, 1), Decimal(7), Decimal(1)), (1, 5, day(2024, 1, 1), Decimal(-3), Decimal(2)), (1, 6, day(2024, 1, 1), Decimal(0), None),
    ], POSITIONS)
    got = {(r["product_id"], r["live_qty"], r["book_qty"], r["difference"], r["difference_value"]) for r in live_stock.reconcile(live, book).collect()}
    assert got == {(1, 5, 4, 1, 2), (4, 2, None, 2, None), (5, None, -3, 3, 6)}
