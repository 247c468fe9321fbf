"""Data-quality jobs over silver, the fact inputs and the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.functions.parsing import parse_timestamp
from shelfstack.operators import quality
from shelfstack.operators.silver import dedupe_latest, latest_first, typed_rows
from shelfstack.plans import common
from shelfstack.sources.catalog import LANDING, read_table

# The clock of the freshness check.
FRESHNESS_AS_OF = "2024-12-31 12:00:00"


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a NULL critical column, one row per row and column."""
    common.start(spark)
    return quality.check_not_null(common.silver(spark, root))


def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids occurring more than once across the days of silver."""
    common.start(spark)
    return quality.check_unique(common.silver(spark, root))


def check_warehouse_refs(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse ids of merged silver that the warehouse dimension lacks."""
    common.start(spark)
    return quality.check_relationship(common.merged(spark, root), common.warehouses(spark, root))


def _stats(spark: SparkSession, root: str) -> DataFrame:
    before = quality.quality_stats(common.typed(spark, root)).withColumn("stage", F.lit("before"))
    after = quality.quality_stats(common.silver(spark, root)).withColumn("stage", F.lit("after"))
    return before.unionByName(after)


def quality_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total, duplicate and incomplete silver records per day, before and after dedupe."""
    common.start(spark)
    return _stats(spark, root).select(
        "ingestion_date", "stage", "total_records", "duplicate_records", "null_records",
        "duplicate_rate", "null_rate",
    )


def quality_rate_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed duplicate-rate and null-rate tests per ingestion day."""
    common.start(spark)
    after = quality.quality_stats(common.silver(spark, root))
    return quality.quality_failures(after)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per fact column: NULLs, unparseable text and over-long labels of merged silver."""
    common.start(spark)
    typed = typed_rows(common.bronze(spark, root), common.warehouses(spark, root), keep_raw=True)
    day_of_null_id = F.when(F.col("transaction_id").isNull(), F.col("ingestion_date"))
    merged = dedupe_latest(typed, ["transaction_id", day_of_null_id], latest_first())
    c = F.col
    checks = {
        "transaction_id": {"value": c("transaction_id"), "raw": c("raw_transaction_id")},
        "transaction_timestamp": {"value": c("transaction_timestamp"), "raw": c("raw_timestamp_string")},
        "warehouse_id": {"value": c("warehouse_id"), "raw": c("raw_warehouse_id")},
        "product_id": {"value": c("product_id"), "raw": c("raw_product_id")},
        "sku": {"value": c("sku"), "max_length": 50},
        "transaction_type": {"value": c("transaction_type"), "max_length": 20},
        "quantity": {"value": c("quantity"), "raw": c("raw_quantity")},
        "unit_price": {"value": c("unit_price"), "raw": c("raw_unit_price")},
        "source_system": {"value": c("source_system"), "max_length": 30},
    }
    return quality.check_schema(merged, checks).select(
        "column_name", "total_rows", "null_values", "bad_type", "too_long"
    )


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Feeds whose newest load is older than allowed at the check time."""
    common.start(spark)
    return quality.check_freshness(read_table(spark, root, LANDING), FRESHNESS_AS_OF)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every landing column."""
    common.start(spark)
    return quality.profile_table(read_table(spark, root, LANDING))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving landing rows per feed and arrival day."""
    common.start(spark)
    landing = read_table(spark, root, LANDING)
    return quality.late_arrivals(landing, parse_timestamp("timestamp_string")).select(
        "source_system", "arrival_date", "total_rows", "late_rows", "max_lag_days", "unparsed_rows"
    )
