"""Stock carried through time: what each warehouse and product held in months with and without activity.

A position holds until the next one of its warehouse and product.  These
intervals are cut at month ends only, so no calendar of every day is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstack.functions.parsing import utc_month
from shelfstack.session import broadcast_if_small

VALUE_TYPE = "decimal(38,6)"


def monthly_holdings(positions: DataFrame, last_month: str) -> DataFrame:
    """Every stock level in every month that it held in, up to ``last_month``.

    ``n_days`` are the days of the month that ended with the level, and
    ``at_month_end`` tells whether the last one did.  ``unit_cost`` is the
    latest known cost of that time, NULL before there is one.
    """
    by_date = Window.partitionBy("warehouse_id", "product_id").orderBy("snapshot_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.add_months(F.lit(last_month).cast("date"), 1)
    levels = positions.where(F.col("snapshot_date") < end).select(
        "warehouse_id", "product_id", "quantity_on_hand", F.last("unit_cost", ignorenulls=True).over(so_far).alias("unit_cost"),
        F.col("snapshot_date").alias("since"), F.coalesce(F.lead("snapshot_date").over(by_date), end).alias("until"),
    )
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    next_month = F.add_months("month", 1)
    held_until = F.least("until", next_month)
    return levels.withColumn("month", F.explode(months)).select(
        "month", "warehouse_id", "product_id", "quantity_on_hand", "unit_cost",
        F.datediff(held_until, F.greatest("since", "month")).alias("n_days"), (held_until == next_month).alias("at_month_end"),
    )


def month_end_value(holdings: DataFrame, products: DataFrame) -> DataFrame:
    """Value of the stock held at each month's end, by warehouse and product category.

    Stock without a known cost is left out; a group with no other stock has the value NULL.
    """
    pr = products.select("product_id", "product_category")
    value = F.sum(F.col("quantity_on_hand") * F.col("unit_cost")).cast(VALUE_TYPE)
    return holdings.where("at_month_end").join(broadcast_if_small(pr), "product_id").groupBy(
        "month", "warehouse_id", "product_category"
    ).agg(value.alias("inventory_value"))


def inventory_turnover(holdings: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly turnover per warehouse and category: units picked over average stock.

    The average is of end-of-day stock over all days of the month, so stock
    that sits untouched counts too.  Turnover is NULL when it is not positive.
    """
    pr = products.select("product_id", "product_category")
    keys = ["month", "warehouse_id", "product_category"]
    days = F.dayofmonth(F.last_day("month"))
    stock = holdings.join(broadcast_if_small(pr), "product_id").groupBy(*keys).agg(
        F.sum(F.col("quantity_on_hand") * F.col("n_days")).cast("double").alias("unit_days")
    ).select(*keys, (F.col("unit_days") / days).alias("avg_on_hand"))
    picks = transactions.where(
        (F.col("transaction_type") == "pick") & F.col("quantity").isNotNull()
        & F.col("transaction_timestamp").isNotNull() & F.col("warehouse_id").isNotNull()
    ).withColumn("month", utc_month("transaction_timestamp"))
    picked = picks.join(broadcast_if_small(pr), "product_id").groupBy(*keys).agg(F.sum("quantity").alias("units_picked"))
    units = F.coalesce(F.col("units_picked"), F.lit(0)).cast("decimal(38,2)")
    return stock.join(picked, keys, "full_outer").select(
        *keys, units.alias("units_picked"), "avg_on_hand",
        F.when(F.col("avg_on_hand") > 0, units.cast("double") / F.col("avg_on_hand")).alias("turnover"),
    )


def capacity_use(positions: DataFrame, warehouses: DataFrame, last_month: str) -> DataFrame:
    """Each warehouse's fullest day of every month, against the room that it has.

    Stock carries through days and months without activity; negative stock takes
    no room.  Every change of a product's stock is added up by warehouse and day
    first, so what is put in order afterwards is one row per warehouse and day.
    """
    end = F.add_months(F.lit(last_month).cast("date"), 1)
    of_product = Window.partitionBy("warehouse_id", "product_id").orderBy("snapshot_date")
    level = F.greatest("quantity_on_hand", F.lit(0))
    changes = positions.where(F.col("snapshot_date") < end).select(
        "warehouse_id", F.col("snapshot_date").alias("since"), (level - F.coalesce(F.lag(level).over(of_product), F.lit(0))).alias("change")
    ).groupBy("warehouse_id", "since").agg(F.sum("change").alias("change"))
    # A month with activity also starts with a level of its own: a warehouse is empty before its first position.
    starts = changes.select("warehouse_id", F.trunc("since", "month").alias("since"), F.lit(0).alias("change"))
    by_day = changes.unionByName(starts).groupBy("warehouse_id", "since").agg(F.sum("change").alias("change"))
    of_warehouse = Window.partitionBy("warehouse_id").orderBy("since")
    levels = by_day.select(
        "warehouse_id", "since", F.sum("change").over(of_warehouse).cast("decimal(38,2)").alias("stock"),
        F.coalesce(F.lead("since").over(of_warehouse), end).alias("until"),
    )
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    peaks = levels.withColumn("month", F.explode(months)).groupBy("month", "warehouse_id").agg(
        F.min(F.struct((-F.col("stock")).alias("below"), F.greatest("since", "month").alias("day"))).alias("peak"),
        F.max_by("stock", "since").alias("closing_stock"),
    )
    rooms = warehouses.select("warehouse_id", F.col("capacity").cast("decimal(18,2)").alias("capacity"))
    peak = (-F.col("peak.below")).cast("decimal(38,2)")
    return peaks.join(broadcast_if_small(rooms), "warehouse_id").select(
        "month", "warehouse_id", peak.alias("peak_stock"), F.col("peak.day").alias("peak_date"), "closing_stock", "capacity",
        F.when(F.col("capacity") != 0, 100 * peak.cast("double") / F.col("capacity").cast("double")).alias("peak_use_pct"),
    )
