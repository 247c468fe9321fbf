"""Reading the warehouse's stored tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstack.session import table_path

WAREHOUSES = "dim_warehouse"
PRODUCTS = "dim_product"
SUPPLIERS = "dim_supplier"
LANDING = "landing_txn"
CDC_FEED = "cdc_feed"
DELIVERIES = "supplier_deliveries"
FULFILLMENT = "order_fulfillment"
TABLE_STATS = "table_stats"
SCAN_LOG = "scan_log"
QUERY_LOG = "query_log"
QUERY_TEXT = "query_text"
DISK_NODES = "disk_nodes"
MASTER_FEED = "master_feed"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the warehouse under ``root``."""
    return spark.read.parquet(table_path(root, name))
