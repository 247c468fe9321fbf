"""The star schema: conforming silver to the fact, dimensions, star joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.functions.parsing import utc_date
from shelfstack.session import broadcast_if_small

# Declared string lengths of the fact table, in Unicode characters.
FACT_STRING_LENGTHS = {"sku": 50, "transaction_type": 20, "source_system": 30}

FACT_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "warehouse_id",
    "product_id",
    "sku",
    "supplier_id",
    "transaction_type",
    "quantity",
    "unit_cost",
    "total_value",
    "source_system",
    "batch_id",
]


def conform_fact(merged: DataFrame, products: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Load merged silver rows into the declared fact shape.

    Rows missing a NOT NULL column, with an empty or over-long label, or
    with a product the dimension does not know are left out.  Unit cost is
    the price at four decimals and total value their exact product.  Unknown
    warehouses stay: reports drop them by joining.  Columns named in ``keep``
    stay as they are.
    """
    valid = merged.where(
        F.col("transaction_id").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
        & F.col("warehouse_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("sku").isNotNull()
        & (F.length("sku") > 0)
        & (F.length("sku") <= FACT_STRING_LENGTHS["sku"])
        & F.col("transaction_type").isNotNull()
        & (F.length("transaction_type") <= FACT_STRING_LENGTHS["transaction_type"])
    )
    supplier_of = products.select("product_id", "supplier_id")
    unit_cost = F.col("unit_price").cast("decimal(18,4)")
    return valid.join(broadcast_if_small(supplier_of), "product_id", "inner").select(
        "transaction_id",
        "transaction_timestamp",
        "warehouse_id",
        "product_id",
        "sku",
        F.col("supplier_id").cast("int").alias("supplier_id"),
        "transaction_type",
        "quantity",
        unit_cost.alias("unit_cost"),
        (F.col("quantity") * unit_cost).cast("decimal(18,4)").alias("total_value"),
        "source_system",
        F.col("batch_id").cast("string").alias("batch_id"),
        *keep,
    )


# Partition column of a stored fact: the UTC month of the transaction.
FACT_MONTH = "txn_month"


def filter_scope(fact: DataFrame, since: str | None = None) -> DataFrame:
    """Inclusive lower bound on transaction time, compared on the bare column.

    On a stored fact partitioned by month the same bound is also stated on
    the partition column, so whole months are skipped at planning time.
    """
    if since is None:
        return fact
    scoped = fact.where(F.col("transaction_timestamp") >= F.lit(since).cast("timestamp"))
    if FACT_MONTH in fact.columns:
        first_month = F.trunc(utc_date(F.lit(since).cast("timestamp")), "month")
        scoped = scoped.where(F.col(FACT_MONTH) >= first_month)
    return scoped


def store_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by transaction month; return it read back (with the month column)."""
    from shelfstack.functions.parsing import utc_month
    from shelfstack.operators.tables import few_files, materialize

    by_month = few_files(fact.withColumn(FACT_MONTH, utc_month("transaction_timestamp")), FACT_MONTH)
    return materialize(by_month, path, partition_by=[FACT_MONTH])


def star_join(fact: DataFrame, warehouses: DataFrame, products: DataFrame, region: str | None = None) -> DataFrame:
    """Inner-join the fact to its warehouse and product dimensions.

    The region filter is applied to the (small) warehouse side before the
    join, and both dimensions are broadcast after a size check so the fact is
    never shuffled for the joins.  Facts without a match on either side drop.
    """
    wh = warehouses.select("warehouse_id", "warehouse_name", "region")
    if region is not None:
        wh = wh.where(F.col("region") == F.lit(region))
    pr = products.select("product_id", "product_category")
    return fact.join(broadcast_if_small(wh), "warehouse_id", "inner").join(
        broadcast_if_small(pr), "product_id", "inner"
    )


def build_dim_date(
    spark: SparkSession,
    start: str | dt.date,
    end: str | dt.date,
    fiscal_start_month: int = 1,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar columns.

    Weekdays and weeks follow ISO 8601 (Monday = 1).  The fiscal year starts
    on the first of ``fiscal_start_month`` and is named for the calendar year
    it ends in; fiscal periods count months from its start and fiscal weeks
    count 7-day blocks from its first day.  ``holidays`` is an optional
    DataFrame with a ``date_value`` column.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    n_days = (end_d - start_d).days + 1
    m0 = int(fiscal_start_month)
    d = F.col("date_value")
    days = spark.range(n_days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date_value")
    )
    fiscal_period = F.pmod(F.month(d) - F.lit(m0), F.lit(12)) + 1
    fiscal_year = F.year(d) + F.when(F.lit(m0 > 1) & (F.month(d) >= m0), 1).otherwise(0)
    fy_start = F.make_date(fiscal_year - F.lit(1 if m0 > 1 else 0), F.lit(m0), F.lit(1))
    iso_dow = F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1
    out = days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_dow.cast("int").alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        fiscal_year.cast("int").alias("fiscal_year"),
        ((fiscal_period - 1) / 3 + 1).cast("int").alias("fiscal_quarter"),
        fiscal_period.cast("int").alias("fiscal_period"),
        (F.floor(F.datediff(d, fy_start) / 7) + 1).cast("int").alias("fiscal_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        (iso_dow >= 6).alias("is_weekend"),
    )
    if holidays is None:
        return out.withColumn("is_holiday", F.lit(False))
    hol = holidays.select("date_value").distinct().withColumn("_holiday", F.lit(True))
    return (
        out.join(broadcast_if_small(hol), "date_value", "left")
        .withColumn("is_holiday", F.coalesce(F.col("_holiday"), F.lit(False)))
        .drop("_holiday")
    )


# Declared shapes of the dimension tables: (column, type, nullable, max length).
DIMENSION_SHAPES = {
    "dim_warehouses": [
        ("warehouse_id", "int", False, None), ("warehouse_name", "string", False, None),
        ("location", "string", False, 50), ("region", "string", False, 30),
        ("capacity", "decimal(18,2)", False, None),
    ],
    "dim_products": [
        ("product_id", "int", False, None), ("sku", "string", False, 50),
        ("product_category", "string", False, 30), ("subcategory", "string", False, 30),
        ("brand", "string", False, 30), ("supplier_id", "int", False, None),
    ],
    "dim_suppliers": [
        ("supplier_id", "int", False, None), ("supplier_name", "string", False, 100),
        ("country", "string", False, 50), ("rating", "decimal(3,2)", True, None),
        ("status", "string", False, 20), ("created_date", "date", False, None),
    ],
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Load rows into a declared dimension shape.

    Each declared column is cast with ``try_cast`` (a bad value becomes
    NULL); rows that then break a NOT NULL column or a declared length are
    left out, so the result always fits the declaration.
    """
    shape = DIMENSION_SHAPES[table]
    typed = df.select(*[F.col(c).try_cast(t).alias(c) for c, t, _, _ in shape])
    keep = F.lit(True)
    for c, t, nullable, max_len in shape:
        if not nullable:
            keep = keep & F.col(c).isNotNull()
        if max_len is not None:
            keep = keep & (F.col(c).isNull() | (F.length(c) <= max_len))
    return typed.where(keep)
