"""Jobs over the change feed and the domain event streams.

The change-feed jobs run Structured Streaming consumers over the stored
feed with ``availableNow`` triggers, then read their sink tables back.
Each run uses a fresh folder (and checkpoint) under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.operators import gold, lifecycle, live_stock
from shelfstack.operators.tables import materialize
from shelfstack.plans import common
from shelfstack.session import broadcast_if_small, new_work_dir, table_path
from shelfstack.sources.catalog import CDC_FEED, DELIVERIES, FULFILLMENT, LANDING, read_table
from shelfstack.operators.silver import landing_as_bronze, typed_rows
from shelfstack.streaming import alerts, cdc, changelog, domain, jobs, recovery
from shelfstack.streaming.sinks import read_latest, read_table as read_table_of_batches

# Replay point of the historical state and clock of changelog compaction.
STATE_UNTIL = "2024-12-15 00:00:00"
COMPACT_AS_OF = "2025-01-01 00:00:00"
RETENTION_AS_OF = "2025-01-01"
# The alert consumer's first start, and the failure that current stock is recovered from.
ALERTS_SINCE = "2024-12-20 00:00:00"
FAILED_AT = "2024-12-20 15:30:00"
# The day that open deliveries and coming stockouts are judged on.
JUDGED_AT = "2025-01-01 00:00:00"
# Retention of each stream in days.
RETENTION_DAYS = {"cdc": 30, "movements": 30, "deliveries": 90, "fulfillment": 30}


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return jobs.read_feed_stream(spark, table_path(root, CDC_FEED))


def _operational(spark: SparkSession, root: str) -> str:
    work = new_work_dir(spark, "cdc_operational")
    jobs.run(jobs.operational_consumer(_feed(spark, root), work, f"{work}/_checkpoint", common.warehouses(spark, root)))
    return work


def _event_log(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "cdc_event_log")
    jobs.run(jobs.event_log_consumer(_feed(spark, root), f"{work}/log", f"{work}/_checkpoint"))
    return jobs.read_event_log(spark, f"{work}/log")


def _state(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "cdc_state")
    jobs.run(jobs.state_consumer(_feed(spark, root), f"{work}/state", f"{work}/_checkpoint"))
    return jobs.read_state(spark, f"{work}/state")


def _kpis(spark: SparkSession, root: str, size: str) -> DataFrame:
    # Redelivered events must count once, so the consumer follows the table of first copies.
    events = jobs.read_events_stream(spark, f"{_operational(spark, root)}/deduped")
    work = new_work_dir(spark, "cdc_kpis")
    jobs.run(jobs.kpi_consumer(events, f"{work}/kpis", f"{work}/_checkpoint", size))
    return jobs.read_kpis(spark, f"{work}/kpis")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_cdc(read_table(spark, root, CDC_FEED))


def decode_cdc(spark: SparkSession, root: str) -> DataFrame:
    """Valid, standardised change events (redeliveries kept)."""
    common.start(spark)
    work = _operational(spark, root)
    return read_table_of_batches(spark, f"{work}/events").select(*cdc.EVENT_COLUMNS)


def cdc_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Change records that fail decoding, with the first failed check."""
    common.start(spark)
    work = _operational(spark, root)
    return read_table_of_batches(spark, f"{work}/rejects").select("record_id", "arrival_ts", "payload", "reason")


def dedupe_cdc_events(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct change event once, as its first delivered copy."""
    common.start(spark)
    work = _operational(spark, root)
    return read_table_of_batches(spark, f"{work}/deduped").select("record_id", *cdc.EVENT_IDENTITY)


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts published by the operational consumer."""
    common.start(spark)
    work = _operational(spark, root)
    return read_table_of_batches(spark, f"{work}/alerts").select(
        "record_id", "wh", "sku", "qty", "ts", "threshold", "alert_type", "warehouse_name", "region"
    )


def cdc_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only event log, partitioned by event date."""
    common.start(spark)
    return _event_log(spark, root).select(*cdc.EVENT_COLUMNS, "event_date")


def cdc_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per warehouse and SKU from the streaming state table."""
    common.start(spark)
    return _state(spark, root)


def cdc_kpis_5min(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return _kpis(spark, root, "5 minutes")


def cdc_kpis_hourly(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return _kpis(spark, root, "1 hour")


def current_stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Live stock per warehouse and product category."""
    common.start(spark)
    return cdc.stock_by_category(_state(spark, root), common.products(spark, root), common.warehouses(spark, root))


def cdc_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Stock per key at a past instant, replayed from the event log."""
    common.start(spark)
    return cdc.state_as_of(_event_log(spark, root), STATE_UNTIL)


def compact_changelog(spark: SparkSession, root: str) -> DataFrame:
    """A change log compacted in place to the latest record per key, read back as its readers see it."""
    common.start(spark)
    log = new_work_dir(spark, "change_log")
    jobs.run(changelog.log_consumer(_feed(spark, root), log, f"{log}-checkpoint"))
    changelog.compact(spark, log, COMPACT_AS_OF, upto=changelog.last_batch(spark, log))
    return cdc.compact_changelog(changelog.read_log(spark, log), COMPACT_AS_OF)


def collapse_cdc_batch(spark: SparkSession, root: str) -> DataFrame:
    """The last change per key in each hourly arrival batch."""
    common.start(spark)
    return cdc.collapse_batches(_decoded(spark, root))


def anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stock level jumps above the limit, on event-time order per key."""
    common.start(spark)
    return cdc.anomaly_alerts(cdc.first_copies(_decoded(spark, root)))


def restock_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock and anomaly alerts on events since the consumer's start, in a stream table that keeps them seven days."""
    common.start(spark)
    work = new_work_dir(spark, "restock_alerts")
    jobs.run(alerts.alert_consumer(_feed(spark, root), f"{work}/published", f"{work}/_checkpoint", ALERTS_SINCE))
    published = alerts.read_alerts(spark, f"{work}/published")
    lifecycle.apply_retention(published, "ts", f"{work}/stream", RETENTION_AS_OF, alerts.ALERT_DAYS)
    return spark.read.schema(published.schema).parquet(f"{work}/stream").select("record_id", "alert_type", "wh", "sku", "qty", "ts")


def recover_stock_after_failover(spark: SparkSession, root: str) -> DataFrame:
    """Stock in the last snapshot before a failure, and as recovered by a replay of the records after it."""
    common.start(spark)
    work = new_work_dir(spark, "failover")
    log = read_table(spark, root, CDC_FEED)
    taken = recovery.last_snapshot_before(FAILED_AT)
    recovery.write_snapshot(log, taken, f"{work}/snapshot")
    recovered = recovery.recover(log, f"{work}/snapshot", FAILED_AT, work)
    held, _ = recovery.read_snapshot(spark, f"{work}/snapshot")
    in_stock = [df.where("op <> 'DELETE'").select("wh", "sku", F.col("qty").alias(name)) for df, name in ((held, "snapshot_qty"), (recovered, "recovered_qty"))]
    return in_stock[0].join(in_stock[1], ["wh", "sku"], "full_outer")


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Expire events past each stream's retention; report kept and expired rows."""
    common.start(spark)
    streams = {
        "cdc": (_decoded(spark, root), "ts"),
        "deliveries": (read_table(spark, root, DELIVERIES), "ts"),
        "fulfillment": (read_table(spark, root, FULFILLMENT), "ts"),
    }
    reports = []
    for name, (df, ts) in streams.items():
        work = new_work_dir(spark, f"retention_{name}")
        reports.append(
            lifecycle.apply_retention(df, ts, work, RETENTION_AS_OF, RETENTION_DAYS[name]).select(
                F.lit(name).alias("stream"), "*"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "deliveries")
    stream = jobs.read_table_stream(spark, table_path(root, DELIVERIES))
    jobs.run(jobs.deliveries_consumer(stream, work, f"{work}/_checkpoint"))
    return jobs.read_matches(spark, work).select(
        "delivery_id", "supplier_id", "warehouse_id", "shipped_at", "received_at", "transit_hours",
        "shipped_qty", "received_qty",
    )


def _fulfillment(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "fulfillment")
    stream = jobs.read_table_stream(spark, table_path(root, FULFILLMENT))
    jobs.run(jobs.fulfillment_consumer(stream, f"{work}/orders", f"{work}/_checkpoint"))
    return jobs.read_fulfillment(spark, f"{work}/orders")


def net_movements(spark: SparkSession, root: str) -> DataFrame:
    """Net receipts, picks and adjustments per warehouse and product, from the landing stream."""
    common.start(spark)
    work = new_work_dir(spark, "net_movements")
    landing_stream = jobs.read_table_stream(spark, table_path(root, LANDING))
    typed = typed_rows(landing_as_bronze(landing_stream), common.warehouses(spark, root))
    jobs.run(jobs.movements_consumer(typed, f"{work}/versions", f"{work}/_checkpoint"))
    return jobs.read_movements(spark, f"{work}/versions").select(
        "warehouse_id", "product_id", "received", "picked", "adjusted", "net"
    )


def movement_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Daily receipts, picks and adjustments per warehouse, over the days that the movement stream keeps.

    The stream carries what warehouses and the planning system report, not web orders.
    """
    common.start(spark)
    work = new_work_dir(spark, "movement_dashboard")
    landing_stream = jobs.read_table_stream(spark, table_path(root, LANDING)).where(F.col("source_system").isin("wms", "erp"))
    typed = typed_rows(landing_as_bronze(landing_stream), common.warehouses(spark, root))
    jobs.run(jobs.movements_consumer(typed, f"{work}/versions", f"{work}/_checkpoint"))
    kept = jobs.keep_movements(spark, f"{work}/versions", f"{work}/stream", RETENTION_AS_OF, RETENTION_DAYS["movements"])
    daily = domain.movement_totals(kept.withColumnRenamed("event_date", "movement_date"), ["movement_date", "warehouse_id"])
    regions = common.warehouses(spark, root).select("warehouse_id", "region")
    return daily.join(broadcast_if_small(regions), "warehouse_id", "left").select(
        "movement_date", "warehouse_id", "region", "movements", "received", "picked", "adjusted", "net"
    )


def match_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Shipments paired with their receipts, from the delivery stream."""
    common.start(spark)
    return _deliveries(spark, root)


def supplier_transit_stats(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return domain.supplier_transit_stats(_deliveries(spark, root), common.suppliers(spark, root))


def fulfillment_status(spark: SparkSession, root: str) -> DataFrame:
    """Each order's furthest stage and stage times, from the fulfilment stream."""
    common.start(spark)
    return _fulfillment(spark, root)


def fulfillment_by_warehouse_month(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return domain.fulfillment_by_warehouse_month(_fulfillment(spark, root), common.warehouses(spark, root))


def apply_cdc_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Set stock to the levels of the change stream and recompute the gold groups that it touches.

    The closing levels are stored beside the silver transactions, which stay as
    they are; a repeated run sets the same levels.
    """
    common.start(spark)
    work = new_work_dir(spark, "cdc_levels")
    levels = materialize(cdc.closing_levels(_decoded(spark, root), common.products(spark, root)), f"{work}/silver_levels")
    positions = gold.positions_at_levels(common.merged(spark, root), levels)
    return materialize(gold.daily_inventory_snapshot(positions), f"{work}/gold")


def cdc_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Run the operational and analytical consumers of one feed side by side.

    Three streaming queries read the same feed, each with its own checkpoint
    and sink, started together, so one consumer's progress never waits on
    another's.  The KPIs follow the operational consumer's distinct events.  Returns, per consumer, its sink rows
    and the last micro-batch it committed.
    """
    common.start(spark)
    work = new_work_dir(spark, "cdc_fan_out")
    queries = {
        "operational": jobs.operational_consumer(_feed(spark, root), f"{work}/operational", f"{work}/_cp/operational",
                                                 common.warehouses(spark, root)),
        "event_log": jobs.event_log_consumer(_feed(spark, root), f"{work}/event_log", f"{work}/_cp/event_log"),
        "state": jobs.state_consumer(_feed(spark, root), f"{work}/state", f"{work}/_cp/state"),
    }
    jobs.run(queries["operational"])
    distinct = jobs.read_events_stream(spark, f"{work}/operational/deduped")
    queries["kpis_hourly"] = jobs.kpi_consumer(distinct, f"{work}/kpis", f"{work}/_cp/kpis", "1 hour")
    last_batch = {}
    for name, q in queries.items():
        jobs.run(q)
        progress = q.lastProgress or {}
        last_batch[name] = int(progress.get("batchId", -1))
    sinks = {
        "operational": read_table_of_batches(spark, f"{work}/operational/deduped"),
        "event_log": jobs.read_event_log(spark, f"{work}/event_log"),
        "state": read_table_of_batches(spark, f"{work}/state"),
        "kpis_hourly": read_table_of_batches(spark, f"{work}/kpis"),
    }
    out = None
    for name, df in sinks.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("consumer"), "rows", F.lit(last_batch[name]).cast("bigint").alias("last_batch")
        )
        out = part if out is None else out.unionByName(part)
    return out


def overdue_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Shipments still on their way, and which of them are later than their supplier usually is."""
    common.start(spark)
    work = new_work_dir(spark, "delivery_progress")
    stream = jobs.read_table_stream(spark, table_path(root, DELIVERIES))
    jobs.run(jobs.delivery_progress_consumer(stream, f"{work}/deliveries", f"{work}/_checkpoint", JUDGED_AT))
    progress = read_latest(spark, f"{work}/deliveries", ["delivery_id"])
    return domain.overdue_deliveries(progress, _deliveries(spark, root), common.suppliers(spark, root), JUDGED_AT)


def reconcile_live_stock(spark: SparkSession, root: str) -> DataFrame:
    """Where live stock disagrees with the stock that transactions lead to, and what the difference is worth."""
    common.start(spark)
    live = live_stock.stock_by_product(_state(spark, root), common.products(spark, root))
    return live_stock.reconcile(live, gold.daily_positions(common.merged(spark, root)))


def stockout_before_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Selling products, and whether each runs out before a delivery from its supplier would usually arrive."""
    common.start(spark)
    live = live_stock.stock_by_product(_state(spark, root), common.products(spark, root))
    lead_times = domain.usual_transit_days(_deliveries(spark, root))
    return live_stock.stockout_before_delivery(live, common.merged(spark, root), lead_times, JUDGED_AT)
