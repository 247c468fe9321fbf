"""Batch warehouse jobs: silver, the fact, monthly reports, gold snapshots.

Each job reads the stored tables under ``root`` and returns a DataFrame.
The SQL constants beside them state the same results in plain SQL over the
same tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.operators import gold, holdings, master, restatement, trends, versions
from shelfstack.operators.star import build_dim_date, store_fact
from shelfstack.operators.tables import few_files, materialize
from shelfstack.plans import common
from shelfstack.session import broadcast_if_small, new_work_dir
from shelfstack.functions.parsing import utc_date
from shelfstack.sources.catalog import MASTER_FEED, read_table

# Scope of the monthly report: one region, transactions since a date.
REPORT_SINCE = "2023-01-01 00:00:00"
REPORT_REGION = "North America"
# The trend window: 36 whole months before this date.
TREND_AS_OF = "2025-01-01"
TREND_MONTHS = 36
# The fiscal calendar: years 2021-2024, fiscal year from February.
CALENDAR_START = "2021-01-01"
CALENDAR_END = "2024-12-31"
FISCAL_START_MONTH = 2


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flagged silver rows, one per ingestion day and transaction."""
    common.start(spark)
    return common.silver(spark, root)


def silver_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver folded across days: each transaction's latest-ingested version."""
    common.start(spark)
    return common.merged(spark, root).select(
        "transaction_id", "transaction_timestamp", "warehouse_id", "product_id", "sku",
        "transaction_type", "quantity", "unit_price", "currency", "ingestion_timestamp",
        "ingestion_date", "source_file", "is_negative_qty", "has_null_in_critical_cols",
        "is_invalid_warehouse_id",
    )


def conform_fact(spark: SparkSession, root: str) -> DataFrame:
    """The inventory transaction fact, written as a table and read back."""
    common.start(spark)
    stored = store_fact(common.fact(spark, root), new_work_dir(spark, "fact_inventory_transactions"))
    return stored.drop("txn_month")


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quantity and value by warehouse name and category (flagship)."""
    common.start(spark)
    return trends.monthly_report(
        common.fact(spark, root), common.warehouses(spark, root), common.products(spark, root),
        REPORT_SINCE, REPORT_REGION,
    )


def _monthly_inventory_table(spark: SparkSession, root: str) -> DataFrame:
    view = trends.monthly_inventory(
        common.fact(spark, root), common.warehouses(spark, root), common.products(spark, root),
        REPORT_SINCE, REPORT_REGION,
    )
    return materialize(few_files(view, "month"), new_work_dir(spark, "monthly_inventory"), partition_by=["month"])


def monthly_inventory_view(spark: SparkSession, root: str) -> DataFrame:
    """The report's pre-aggregate, stored partitioned by month."""
    common.start(spark)
    return _monthly_inventory_table(spark, root).select(
        "warehouse_id", "warehouse_name", "product_id", "product_category", "month",
        "total_quantity", "total_value",
    )


def report_from_summary(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report served from the stored pre-aggregate."""
    common.start(spark)
    return trends.report_from_summary(_monthly_inventory_table(spark, root))


def monthly_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sums per warehouse and category for the 36 months before the as-of date."""
    common.start(spark)
    first, last = trends.months_before(TREND_AS_OF, TREND_MONTHS)
    summary = trends.monthly_category_summary(common.fact(spark, root), common.products(spark, root), first, last)
    path = new_work_dir(spark, "monthly_category_summary")
    return materialize(few_files(summary, "month"), path, partition_by=["month"]).select(
        "month", "warehouse_id", "product_category", "total_quantity", "total_value", "n_transactions"
    )


def yoy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year value per warehouse and category month."""
    common.start(spark)
    first, last = trends.months_before(TREND_AS_OF, TREND_MONTHS)
    summary = trends.monthly_category_summary(common.fact(spark, root), common.products(spark, root))
    return trends.yoy_trend(summary, first_month=first, last_month=last)


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day stock, last cost and trailing sales per active key and day."""
    common.start(spark)
    return gold.daily_positions(common.merged(spark, root))


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_inventory_snapshot(gold.daily_positions(common.merged(spark, root)))


def gold_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The gold daily inventory snapshot, written as a table and read back."""
    common.start(spark)
    return materialize(_gold(spark, root), new_work_dir(spark, "gold_daily_snapshot"))


def reorder_list_latest(spark: SparkSession, root: str) -> DataFrame:
    """Products whose latest snapshot flags a reorder, most urgent first."""
    common.start(spark)
    return gold.reorder_list(_gold(spark, root), common.warehouses(spark, root), common.products(spark, root))


def stockout_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows per day, region and stockout risk class."""
    common.start(spark)
    return gold.stockout_risk_counts(_gold(spark, root), common.warehouses(spark, root))


def quality_flags_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Silver quality flag counts per feed and ingestion day."""
    common.start(spark)
    flags = {
        "negative_qty": "is_negative_qty",
        "missing_warehouse": "is_missing_warehouse_id",
        "missing_product": "is_missing_product_id",
        "missing_sku": "is_missing_sku",
        "critical_nulls": "has_null_in_critical_cols",
        "invalid_warehouse": "is_invalid_warehouse_id",
    }
    return common.silver(spark, root).groupBy("source_system", "ingestion_date").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c)).alias(n) for n, c in flags.items()]
    )


def fiscal_period_report(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and value by fiscal year, fiscal period and region."""
    common.start(spark)
    calendar = build_dim_date(spark, CALENDAR_START, CALENDAR_END, FISCAL_START_MONTH).select(
        "date_value", "fiscal_year", "fiscal_period", "is_weekend"
    )
    wh = common.warehouses(spark, root).select("warehouse_id", "region")
    value = F.col("quantity") * F.col("unit_cost")
    rows = (
        common.fact(spark, root)
        .join(broadcast_if_small(wh), "warehouse_id", "inner")
        .withColumn("date_value", utc_date("transaction_timestamp"))
        .join(broadcast_if_small(calendar), "date_value", "inner")
    )
    return rows.groupBy("fiscal_year", "fiscal_period", "region").agg(
        F.sum("quantity").cast("decimal(38,2)").alias("total_quantity"),
        F.sum(value).cast("decimal(38,6)").alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("is_weekend"), value)), F.lit(0)).cast("decimal(38,6)").alias("weekend_value"),
        F.count(F.lit(1)).alias("n_transactions"),
    )


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension for every year between the fact's first and last transaction, written as a table."""
    common.start(spark)
    year = F.year(utc_date("transaction_timestamp"))
    first, last = common.fact(spark, root).agg(F.min(year), F.max(year)).first()
    days = build_dim_date(spark, f"{first or 2000}-01-01", f"{last or 2000}-12-31", FISCAL_START_MONTH)
    if first is None:
        days = days.limit(0)
    return materialize(days, new_work_dir(spark, "dim_date")).select(
        "date_value", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "week_of_year",
        "fiscal_year", "fiscal_quarter", "fiscal_period", "fiscal_week", "is_weekend", "is_holiday",
    )


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load master data into one table per dimension, keep invalid records aside, and return all dimension rows."""
    common.start(spark)
    work = new_work_dir(spark, "dimensions")
    records = materialize(master.parse_records(read_table(spark, root, MASTER_FEED)), f"{work}/records")
    materialize(records.where("not is_valid").select("record_id", "entity", "arrived_at", "payload"), f"{work}/rejects")
    out = None
    for entity, (table, key) in master.ENTITIES.items():
        rows = materialize(master.latest_valid(records, entity), f"{work}/{table}")
        rows = rows.withColumnRenamed(key, "id").withColumn("entity", F.lit(entity))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(
        "entity", "id", "warehouse_name", "location", "region", "capacity", "sku", "product_category", "subcategory",
        "brand", "supplier_id", "supplier_name", "country", "rating", "status", "created_date",
    )


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units picked over average stock per warehouse and category, to see which stock moves and which sits."""
    common.start(spark)
    merged = common.merged(spark, root)
    held = holdings.monthly_holdings(gold.daily_positions(merged), trends.months_before(TREND_AS_OF, TREND_MONTHS)[1])
    return holdings.inventory_turnover(held, merged, common.products(spark, root))


def inventory_value_trend(spark: SparkSession, root: str) -> DataFrame:
    """Value of the stock held at each month's end by warehouse and category, beside the value a year earlier."""
    common.start(spark)
    first, last = trends.months_before(TREND_AS_OF, TREND_MONTHS)
    held = holdings.monthly_holdings(gold.daily_positions(common.merged(spark, root)), last)
    values = holdings.month_end_value(held, common.products(spark, root))
    trend = trends.yoy_trend(values, value="inventory_value", first_month=first, last_month=last)
    return trend.withColumnRenamed("value", "inventory_value")


def restate_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """How each arrival day's new, late and corrected transactions changed the monthly summary."""
    common.start(spark)
    work = new_work_dir(spark, "restatement")
    restatement.restate(common.silver(spark, root), common.products(spark, root), work)
    return restatement.read_changes(spark, work)


def warehouse_capacity_use(spark: SparkSession, root: str) -> DataFrame:
    """How full each warehouse was on its fullest day of every month."""
    common.start(spark)
    last = trends.months_before(TREND_AS_OF, TREND_MONTHS)[1]
    return holdings.capacity_use(gold.daily_positions(common.merged(spark, root)), common.warehouses(spark, root), last)


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past version of each warehouse, product and supplier; deliveries are added to the stored history year by year."""
    common.start(spark)
    work = new_work_dir(spark, "dimension_history")
    records = materialize(master.parse_records(read_table(spark, root, MASTER_FEED)), f"{work}/records")
    first, last = records.agg(F.min(F.year("arrived_at")), F.max(F.year("arrived_at"))).first()
    for year in range(first or 2000, (last or 2000) + 1):
        versions.add_deliveries(records, f"{work}/history", f"{year + 1}-01-01 00:00:00")
    return versions.read_history(spark, f"{work}/history")
