"""Table lifecycle jobs: re-clustering with a name swap, cold tiering, history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.operators import lifecycle, trends
from shelfstack.operators.tables import materialize
from shelfstack.plans import common
from shelfstack.session import new_work_dir

# Rows older than this many years before the as-of date move to the cold store.
ARCHIVE_AS_OF = "2025-01-01"
ARCHIVE_YEARS = 3


def archive_cutoff(as_of: str = ARCHIVE_AS_OF, years: int = ARCHIVE_YEARS) -> str:
    y, m, d = (int(x) for x in as_of[:10].split("-"))
    return f"{y - years:04d}-{m:02d}-{d:02d} 00:00:00"


def _stored_fact(spark: SparkSession, root: str, work: str) -> str:
    path = f"{work}/fact"
    materialize(common.fact(spark, root), path)
    return path


def recluster_fact(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the fact by month and warehouse, sorted by time, and swap it in."""
    common.start(spark)
    work = new_work_dir(spark, "recluster_fact")
    suffix = uuid.uuid4().hex[:8]
    name, previous = f"fact_inventory_transactions_{suffix}", f"fact_inventory_transactions_{suffix}_previous"
    old_path = _stored_fact(spark, root, work)
    lifecycle.table_swap(spark, name, old_path, previous)
    lifecycle.recluster(spark.table(name), f"{work}/fact_reclustered")
    table = lifecycle.table_swap(spark, name, f"{work}/fact_reclustered", previous)
    return table.select(
        "transaction_id", "transaction_timestamp", "warehouse_id", "product_id", "sku", "supplier_id",
        "transaction_type", "quantity", "unit_cost", "total_value", "source_system",
    )


def _tiers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    work = new_work_dir(spark, "archive_cold")
    hot_path = _stored_fact(spark, root, work)
    cutoff = archive_cutoff()
    hot, cold = lifecycle.archive_cold(spark, hot_path, f"{work}/cold", f"{work}/hot_v2", cutoff, "run1")
    # A second run with the same as-of date moves nothing.
    hot, cold = lifecycle.archive_cold(spark, hot, cold, f"{work}/hot_v3", cutoff, "run2")
    return spark.read.parquet(hot), spark.read.parquet(cold).drop("archive_run")


def archive_cold_history(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row once, read back from the hot and cold stores with its tier."""
    common.start(spark)
    hot, cold = _tiers(spark, root)
    cols = ["transaction_id", "transaction_timestamp", "warehouse_id", "product_id", "quantity", "unit_cost"]
    return hot.select(*cols, F.lit("hot").alias("tier")).unionByName(cold.select(*cols, F.lit("cold").alias("tier")))


def full_history_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per warehouse over the hot and cold tiers read as one table."""
    common.start(spark)
    hot, cold = _tiers(spark, root)
    return trends.monthly_by_warehouse(lifecycle.full_history(hot, cold)).select(
        "month", "warehouse_id", "total_quantity", "total_value", "n_transactions"
    )
