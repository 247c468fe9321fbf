"""Bronze to silver: typing, cleaning, quality flags and deduplication.

Silver keeps every row it can type, flagged rather than dropped, and one row
per transaction per ingestion day.  ``merge_latest`` then folds late and
corrected rows across days so each transaction keeps its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstack.functions.parsing import (
    clean_text,
    parse_decimal,
    parse_int,
    parse_long,
    parse_timestamp,
    utc_date,
)
from shelfstack.session import broadcast_if_small

# The nine business columns every feed delivers, as text.
LANDING_COLUMNS = [
    "transaction_id",
    "timestamp_string",
    "warehouse_id",
    "product_id",
    "sku",
    "transaction_type",
    "quantity",
    "unit_price",
    "currency",
]

# Typed business columns of silver, in output order.
BUSINESS_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "warehouse_id",
    "product_id",
    "sku",
    "transaction_type",
    "quantity",
    "unit_price",
    "currency",
]

LINEAGE_COLUMNS = ["ingestion_timestamp", "ingestion_date", "source_system", "source_file", "batch_id"]

FLAG_COLUMNS = [
    "is_negative_qty",
    "is_missing_warehouse_id",
    "is_missing_product_id",
    "is_missing_sku",
    "has_null_in_critical_cols",
    "is_invalid_warehouse_id",
]

SILVER_COLUMNS = BUSINESS_COLUMNS + LINEAGE_COLUMNS + FLAG_COLUMNS

# Columns that make a row unusable for stock keeping when NULL.
CRITICAL_COLUMNS = ["transaction_id", "transaction_timestamp", "warehouse_id", "product_id", "quantity"]

# Default currency of rows that arrive without one.
DEFAULT_CURRENCY = "USD"


def landing_as_bronze(landing: DataFrame) -> DataFrame:
    """Read landed rows as bronze: each row ingested when its file arrived.

    The landing table already carries the feed, the file and its arrival
    instant, so ``ingestion_timestamp`` is ``arrived_at`` and the batch is
    the landed file.
    """
    return landing.select(
        *LANDING_COLUMNS,
        F.col("arrived_at").alias("ingestion_timestamp"),
        F.col("source_file"),
        F.col("source_file").alias("batch_id"),
        utc_date("arrived_at").alias("ingestion_date"),
        F.col("source_system"),
    )


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to lower snake case (``Transaction ID`` -> ``transaction_id``)."""
    import re

    def snake(name: str) -> str:
        s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
        return re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()

    return df.toDF(*[snake(c) for c in df.columns])


def cast_transactions(bronze: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Type the landing text; unparseable values become NULL (never an error).

    Columns named in ``keep`` pass through unchanged.
    """
    return bronze.select(
        *keep,
        parse_long("transaction_id").alias("transaction_id"),
        parse_timestamp("timestamp_string").alias("transaction_timestamp"),
        parse_int("warehouse_id").alias("warehouse_id"),
        parse_int("product_id").alias("product_id"),
        clean_text("sku").alias("sku"),
        clean_text("transaction_type").alias("transaction_type"),
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        F.col("ingestion_timestamp"),
        F.col("ingestion_date"),
        F.col("source_system"),
        F.col("source_file"),
        F.col("batch_id").cast("string").alias("batch_id"),
    )


def critical_null(cols: list[str] = CRITICAL_COLUMNS) -> Column:
    """True when any of ``cols`` is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def flag_quality(typed: DataFrame) -> DataFrame:
    """Row-level quality flags from parsed values; flags are never NULL."""
    return typed.withColumns(
        {
            "is_negative_qty": F.coalesce(F.col("quantity") < 0, F.lit(False)),
            "is_missing_warehouse_id": F.col("warehouse_id").isNull(),
            "is_missing_product_id": F.col("product_id").isNull(),
            "is_missing_sku": F.col("sku").isNull() | (F.col("sku") == ""),
            "has_null_in_critical_cols": critical_null(),
        }
    )


def flag_invalid_warehouse(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """``is_invalid_warehouse_id``: the key is NULL or absent from the dimension.

    The dimension's keys are broadcast after a size check, so the fact side
    is never shuffled for this lookup.
    """
    known = warehouses.select("warehouse_id", F.lit(True).alias("_known_warehouse")).dropDuplicates(
        ["warehouse_id"]
    )
    joined = df.join(broadcast_if_small(known), on="warehouse_id", how="left")
    return joined.withColumn(
        "is_invalid_warehouse_id", F.col("_known_warehouse").isNull()
    ).drop("_known_warehouse")


def latest_first() -> list[Column]:
    """Order that puts a transaction's latest-ingested version first.

    Ties in ingestion time (rows of one file) are broken by the file, then by
    the business columns, all descending with NULL last, so the pick is
    deterministic.
    """
    cols = ["ingestion_timestamp", "source_file"] + BUSINESS_COLUMNS + ["source_system", "batch_id"]
    return [F.col(c).desc_nulls_last() for c in cols]


def dedupe_latest(df: DataFrame, keys: list[Column | str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` by ``order`` (``row_number() == 1``).

    Spark plans this as a window group limit that already keeps one row per
    key on the map side, so a hot key never reaches a single task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def typed_rows(bronze: DataFrame, warehouses: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Silver rows before deduplication: typed, cleaned and flagged.

    With ``keep_raw`` the landing text of each business column is kept as
    ``raw_<column>`` beside its typed value, for schema checks.
    """
    extra = [f"raw_{c}" for c in LANDING_COLUMNS] if keep_raw else []
    if keep_raw:
        bronze = bronze.select("*", *[F.col(c).alias(f"raw_{c}") for c in LANDING_COLUMNS])
    typed = flag_invalid_warehouse(flag_quality(cast_transactions(bronze, keep=extra)), warehouses)
    return typed.select(*SILVER_COLUMNS, *extra)


def silver_transactions(bronze: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One silver row per (ingestion_date, transaction_id), latest ingested wins.

    All rows of a day with a NULL id collapse to one, since they cannot be
    told apart by key.
    """
    return dedupe_latest(
        typed_rows(bronze, warehouses), ["ingestion_date", "transaction_id"], latest_first()
    ).select(*SILVER_COLUMNS)


def merge_latest(silver: DataFrame) -> DataFrame:
    """Fold silver across days: one row per non-NULL transaction id.

    The version with the greatest ingestion time wins wherever its day
    partition is.  NULL ids cannot be matched and stay one per ingestion day.
    The result does not depend on the order days were loaded in.
    """
    day_of_null_id = F.when(F.col("transaction_id").isNull(), F.col("ingestion_date"))
    return dedupe_latest(silver, ["transaction_id", day_of_null_id], latest_first()).select(
        *SILVER_COLUMNS
    )
