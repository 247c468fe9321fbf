"""Domain event streams: stock movements, supplier deliveries, order fulfilment.

The functions are DataFrame transforms that define each stream's result;
repeated deliveries of an event (same ``event_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.functions.parsing import hours_between, minutes_between, utc_month
from shelfstack.operators.ordered import following_min
from shelfstack.session import broadcast_if_small

MOVEMENT_TYPES = ["receipt", "pick", "adjustment"]
# Fulfilment stages in order.
STAGES = ["pick", "pack", "ship", "deliver"]
# Longest plausible transit of a supplier delivery.
MAX_TRANSIT_DAYS = 90


def latest_versions(typed: DataFrame) -> DataFrame:
    """Each transaction's latest-ingested version, complete or not.

    An aggregation keyed by transaction id (partial before the shuffle), so
    it also runs as a streaming aggregation whose state holds one version
    per id.  Ties in ingestion time break as in silver.
    """
    # Greatest first by these columns, NULLs lowest: the silver tie-break order.
    order = F.struct(
        "ingestion_timestamp", "source_file", "transaction_id", "transaction_timestamp", "warehouse_id",
        "product_id", "sku", "transaction_type", "quantity", "unit_price", "currency", "source_system", "batch_id",
    )
    return typed.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.max_by(F.struct("transaction_timestamp", "warehouse_id", "product_id", "transaction_type", "quantity"), order).alias("v")
    ).select("transaction_id", "v.*")


def counted_movements(latest: DataFrame) -> DataFrame:
    """Latest versions that are complete and of a known type.

    A transaction whose latest version is neither counts nowhere; its earlier
    versions don't come back.
    """
    return latest.where(
        F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
        & F.col("transaction_type").isin(*MOVEMENT_TYPES)
    )


def movement_totals(latest: DataFrame, keys: list[str] = ("warehouse_id", "product_id")) -> DataFrame:
    """Number of movements, received, picked and adjusted quantity and the net, by default per warehouse and product."""
    t, q = F.col("transaction_type"), F.col("quantity")

    def total(kind: str):
        return F.coalesce(F.sum(F.when(t == kind, q)), F.lit(0)).cast("decimal(38,2)")

    sums = counted_movements(latest).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("movements"), total("receipt").alias("received"), total("pick").alias("picked"), total("adjustment").alias("adjusted")
    )
    return sums.withColumn(
        "net", (F.col("received") - F.col("picked") + F.col("adjusted")).cast("decimal(38,2)")
    )


def net_movements(typed: DataFrame) -> DataFrame:
    """Received, picked and adjusted quantity per warehouse and product, by each transaction's latest version."""
    return movement_totals(latest_versions(typed)).drop("movements")


def match_deliveries(events: DataFrame, max_transit_days: int = MAX_TRANSIT_DAYS) -> DataFrame:
    """Each delivery's shipment paired with its receipt, with the transit time.

    A receipt qualifies for a shipment of the same delivery when it lies
    between the shipment and ``max_transit_days`` after it.  Of several
    qualifying pairs the earliest shipment, then the earliest receipt, is
    kept.  Events of a delivery are put in time order (a shipment before a
    receipt at the same instant) and each shipment looks up the earliest
    receipt at or after it, so no delivery's events are ever paired all
    against all.
    """
    once = events.dropDuplicates(["event_id"])
    kind = F.lower(F.trim("kind"))
    rows = once.where(kind.isin("shipment", "receipt")).select(
        "delivery_id", "supplier_id", "warehouse_id", "ts", "quantity", "event_id",
        F.when(kind == "shipment", 0).otherwise(1).alias("kind_rank"),
        F.when(kind == "receipt", F.struct(F.col("ts").alias("at"), F.col("quantity").alias("qty"))).alias("receipt"),
    )
    looked_up = following_min(rows, ["delivery_id"], ["ts", "kind_rank", "event_id"], "receipt", "next_receipt")
    qualifying = looked_up.where(
        (F.col("kind_rank") == 0)
        & F.col("next_receipt").isNotNull()
        & (F.col("next_receipt.at") <= F.col("ts") + F.make_dt_interval(days=F.lit(max_transit_days)))
    )
    best = qualifying.groupBy("delivery_id").agg(
        F.min_by(
            F.struct("supplier_id", "warehouse_id", F.col("ts").alias("shipped_at"),
                     F.col("next_receipt.at").alias("received_at"), F.col("quantity").alias("shipped_qty"),
                     F.col("next_receipt.qty").alias("received_qty")),
            F.struct("ts", "next_receipt.at"),
        ).alias("p")
    )
    return best.select(
        "delivery_id", "p.supplier_id", "p.warehouse_id", "p.shipped_at", "p.received_at",
        hours_between("p.received_at", "p.shipped_at").alias("transit_hours"),
        "p.shipped_qty", "p.received_qty",
    )


def supplier_transit_stats(matches: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Matched deliveries per supplier: count, mean and longest transit, short receipts."""
    stats = matches.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("transit_hours").alias("avg_transit_hours"),
        F.max("transit_hours").alias("max_transit_hours"),
        F.count_if(F.col("received_qty") < F.col("shipped_qty")).alias("short_receipts"),
    )
    sup = suppliers.select("supplier_id", "supplier_name", "country", "rating")
    return stats.join(broadcast_if_small(sup), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "country", "rating", "deliveries",
        "avg_transit_hours", "max_transit_hours", "short_receipts",
    )


def delivery_progress(events: DataFrame, as_of: str) -> DataFrame:
    """Per delivery its earliest shipment, and whether anything was received, from events before ``as_of``.

    Repeated events change neither, so this also runs as a streaming
    aggregation with one small row of state per delivery.
    """
    kind = F.lower(F.trim("kind"))
    shipment = F.struct("ts", "event_id", "supplier_id", "warehouse_id", "quantity")
    return events.where(F.col("ts") < F.lit(as_of).cast("timestamp")).groupBy("delivery_id").agg(
        F.min(F.when(kind == "shipment", shipment)).alias("shipment"), F.max(kind == "receipt").alias("is_received")
    )


def usual_transit_days(matches: DataFrame) -> DataFrame:
    """Mean days from shipment to receipt per supplier, over all warehouses."""
    return matches.groupBy("supplier_id").agg((F.avg("transit_hours") / 24).alias("usual_days"))


def overdue_deliveries(progress: DataFrame, matches: DataFrame, suppliers: DataFrame, as_of: str) -> DataFrame:
    """Shipments without a receipt, how long they have been on their way, and whether that is longer than usual.

    ``is_overdue`` is NULL for suppliers that have delivered nothing yet.
    """
    now = F.lit(as_of).cast("timestamp")
    waiting = progress.where(F.col("shipment").isNotNull() & ~F.col("is_received")).select(
        "delivery_id", "shipment.supplier_id", "shipment.warehouse_id", F.col("shipment.ts").alias("shipped_at"),
        F.col("shipment.quantity").alias("shipped_qty"), (hours_between(now, "shipment.ts") / 24).alias("waiting_days"),
    )
    usual = usual_transit_days(matches.where(F.col("received_at") < now))
    names = suppliers.select("supplier_id", "supplier_name")
    return waiting.join(broadcast_if_small(usual), "supplier_id", "left").join(broadcast_if_small(names), "supplier_id", "left").select(
        "delivery_id", "supplier_id", "supplier_name", "warehouse_id", "shipped_at", "shipped_qty", "waiting_days", "usual_days",
        (F.col("waiting_days") > F.col("usual_days")).alias("is_overdue"),
    )


def order_stage_times(events: DataFrame) -> DataFrame:
    """Per order: warehouse, furthest stage rank and first time at each stage.

    Only minima and maxima are taken, so a redelivered event changes
    nothing; this also runs as a streaming aggregation.
    """
    stage = F.lower(F.trim("stage"))
    rank = F.array_position(F.array(*[F.lit(s) for s in STAGES]), stage)
    return events.groupBy("order_id").agg(
        F.min("warehouse_id").alias("warehouse_id"),
        F.max(F.when(rank > 0, rank)).alias("stage_rank"),
        *[F.min(F.when(stage == s, F.col("ts"))).alias(f"{s}_at") for s in STAGES],
    )


def stage_durations(per_order: DataFrame) -> DataFrame:
    """Furthest stage name and minutes between consecutive stages."""
    names = F.array(*[F.lit(s) for s in STAGES])
    return per_order.select(
        "order_id",
        "warehouse_id",
        F.when(F.col("stage_rank").isNotNull(), F.element_at(names, F.col("stage_rank").cast("int"))).alias("furthest_stage"),
        "pick_at", "pack_at", "ship_at", "deliver_at",
        minutes_between("pack_at", "pick_at").alias("pick_to_pack_min"),
        minutes_between("ship_at", "pack_at").alias("pack_to_ship_min"),
        minutes_between("deliver_at", "ship_at").alias("ship_to_deliver_min"),
    )


def fulfillment_status(events: DataFrame) -> DataFrame:
    """Each order's furthest stage, first time at each stage, and minutes between stages."""
    return stage_durations(order_stage_times(events))


def fulfillment_by_warehouse_month(status: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Orders started and delivered per warehouse and pick month, with mean pick-to-delivery hours."""
    started = status.where(F.col("pick_at").isNotNull())
    delivered = F.col("deliver_at").isNotNull()
    agg = started.groupBy("warehouse_id", utc_month("pick_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.avg(F.when(delivered, hours_between("deliver_at", "pick_at"))).alias("avg_pick_to_deliver_hours"),
    )
    wh = warehouses.select("warehouse_id", "region")
    return agg.join(broadcast_if_small(wh), "warehouse_id", "left").select(
        "warehouse_id", "month", "region", "orders", "delivered", "avg_pick_to_deliver_hours"
    )
