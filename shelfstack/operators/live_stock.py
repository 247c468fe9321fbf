"""Live stock from the change feed, set against transactions and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.session import broadcast_if_small

#: Days of sales that tell how fast a product sells.
SALES_DAYS = 7


def stock_by_product(state: DataFrame, products: DataFrame) -> DataFrame:
    """Live stock per warehouse and product: SKUs match whatever their case, and stock without a product is left out."""
    pr = products.select(F.lower("sku").alias("sku"), "product_id", "supplier_id")
    return state.join(broadcast_if_small(pr), "sku").select(
        F.col("wh").alias("warehouse_id"), "product_id", "supplier_id", F.col("qty").alias("live_qty")
    )


def reconcile(live: DataFrame, positions: DataFrame) -> DataFrame:
    """Where live stock differs from the stock that transactions lead to, and what the difference is worth.

    A product that one side lacks counts as 0 there.  Without a known cost the
    difference has no value.
    """
    keys = ["warehouse_id", "product_id"]
    book = positions.groupBy(*keys).agg(
        F.max_by("quantity_on_hand", "snapshot_date").cast("decimal(18,2)").alias("book_qty"),
        F.max_by("unit_cost", F.when(F.col("unit_cost").isNotNull(), F.col("snapshot_date"))).cast("decimal(18,4)").alias("unit_cost"),
    )
    difference = (F.coalesce("live_qty", F.lit(0)) - F.coalesce("book_qty", F.lit(0))).cast("decimal(38,2)")
    return live.select(*keys, "live_qty").join(book, keys, "full_outer").withColumn("difference", difference).where("difference <> 0").select(
        *keys, "live_qty", "book_qty", "difference", "unit_cost",
        (F.col("difference").cast("decimal(20,2)") * F.col("unit_cost")).cast("decimal(38,6)").alias("difference_value"),
    )


def stockout_before_delivery(live: DataFrame, transactions: DataFrame, lead_times: DataFrame, as_of: str) -> DataFrame:
    """For each selling product whether its stock ends before its supplier would usually deliver.

    ``lead_times`` has each supplier's ``usual_days``.  Sales are the picks of the
    last SALES_DAYS days; what did not sell then is left out.
    """
    end = F.lit(as_of).cast("timestamp")
    at = F.col("transaction_timestamp")
    recent = transactions.where(
        (F.col("transaction_type") == "pick") & (at < end) & (at >= end - F.make_dt_interval(days=F.lit(SALES_DAYS)))
    )
    sales = recent.groupBy("warehouse_id", "product_id").agg((F.sum("quantity").cast("double") / SALES_DAYS).alias("daily_sales"))
    days_left = F.col("live_qty") / F.col("daily_sales")
    return live.join(sales.where("daily_sales > 0"), ["warehouse_id", "product_id"]).join(
        broadcast_if_small(lead_times), "supplier_id", "left"
    ).select(
        "warehouse_id", "product_id", "supplier_id", F.col("live_qty").alias("on_hand"), "daily_sales", days_left.alias("days_left"),
        F.col("usual_days").alias("lead_days"), (days_left < F.col("usual_days")).alias("runs_out_first"),
    )
