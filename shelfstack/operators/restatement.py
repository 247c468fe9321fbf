"""A monthly summary that follows late and corrected transactions, with a log of every change.

A corrected transaction takes its old figures out of the month, warehouse and
category that it was in and puts its new ones in.  All versions of transactions
are kept by arrival day, so the changes of a day can be worked out again at any
time and come out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstack.functions.parsing import utc_month
from shelfstack.operators.incremental import SUMMARY_KEYS, _overwrite_partitions
from shelfstack.operators.star import conform_fact
from shelfstack.operators.tables import few_files
from shelfstack.session import broadcast_if_small, path_exists

DAY = "ingestion_date"


def summary_changes(versions: DataFrame, products: DataFrame) -> DataFrame:
    """How each arrival day changed the sums by month, warehouse and category.

    ``versions`` are silver rows, one for each transaction and arrival day.  A
    version counts from its day until the next version's day.
    ``corrected_value`` is the part of the change in value that comes from
    transactions that counted before the day.
    """
    by_day = Window.partitionBy("transaction_id").orderBy(DAY)
    dated = versions.where("transaction_id is not null").withColumn("replaced_on", F.lead(DAY).over(by_day))
    counted = conform_fact(dated, products, keep=[DAY, "replaced_on"]).join(
        broadcast_if_small(products.select("product_id", "product_category")), "product_id"
    )
    steps = F.array(F.struct(F.col(DAY).alias("arrival_date"), F.lit(1).alias("sign")), F.struct(F.col("replaced_on").alias("arrival_date"), F.lit(-1).alias("sign")))
    signed = counted.select(
        "transaction_id", utc_month("transaction_timestamp").alias("month"), "warehouse_id", "product_category", "quantity",
        (F.col("quantity") * F.col("unit_cost")).alias("value"), F.inline(steps),
    ).where("arrival_date is not null")
    # What a day takes out of the summary was in it before, and so was the transaction.
    known = F.min("sign").over(Window.partitionBy("transaction_id", "arrival_date")) < 0
    value = F.col("sign") * F.col("value")
    changes = signed.withColumn("known", known).groupBy("arrival_date", *SUMMARY_KEYS).agg(
        F.sum("sign").alias("transactions_change"),
        F.sum(F.col("sign") * F.col("quantity")).cast("decimal(38,2)").alias("quantity_change"),
        F.sum(value).cast("decimal(38,6)").alias("value_change"),
        F.coalesce(F.sum(F.when(F.col("known"), value)), F.lit(0)).cast("decimal(38,6)").alias("corrected_value"),
    )
    return changes.where("transactions_change <> 0 or quantity_change <> 0 or value_change <> 0 or corrected_value <> 0")


def restate(days: DataFrame, products: DataFrame, folder: str) -> None:
    """Apply the silver rows of one or more arrival days to the summary under ``folder``.

    Days are applied in order, but a run may take several.  Tables are
    ``versions`` and ``changes`` by arrival day and ``summary`` by month; only
    the given days and the months that they change are written.  A day that is
    applied again, or again after a stop at any point, writes the same rows.
    """
    spark = days.sparkSession
    versions, changes, summary = (f"{folder}/{name}" for name in ("versions", "changes", "summary"))
    _overwrite_partitions(few_files(days.where("transaction_id is not null"), DAY), versions, DAY)
    dates = [r[0] for r in days.select(DAY).distinct().collect()]
    if not dates or not path_exists(spark, versions):
        return
    stored = spark.read.schema(days.schema).parquet(versions)
    new = stored.where(F.col(DAY).isin(dates))
    before = stored.where(F.col(DAY) < min(dates)).join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
    last = before.groupBy("transaction_id").agg(F.max_by(F.struct(*days.columns), DAY).alias("v")).select("v.*")
    made = summary_changes(last.unionByName(new.select(*last.columns)), products).where(F.col("arrival_date").isin(dates))
    _overwrite_partitions(few_files(made, "arrival_date"), changes, "arrival_date")
    log = spark.read.schema(made.schema).parquet(changes)
    touched = log.where(F.col("arrival_date").isin(dates)).select("month").distinct()
    sums = log.join(broadcast_if_small(touched), "month", "left_semi").groupBy(*SUMMARY_KEYS).agg(
        F.sum("quantity_change").cast("decimal(38,2)").alias("total_quantity"),
        F.sum("value_change").cast("decimal(38,6)").alias("total_value"),
        F.sum("transactions_change").alias("n_transactions"),
    )
    _overwrite_partitions(few_files(sums, "month"), summary, "month")


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A table of the summary, without rows before its first day."""
    none = spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).select(none.columns) if path_exists(spark, path) else none


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary's groups that have transactions."""
    columns = "month date, warehouse_id int, product_category string, total_quantity decimal(38,2), total_value decimal(38,6), n_transactions long"
    return _read(spark, f"{folder}/summary", columns).where("n_transactions > 0")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The log of changes, one row for each arrival day and group that it changed."""
    columns = (
        "arrival_date date, month date, warehouse_id int, product_category string, transactions_change long, "
        "quantity_change decimal(38,2), value_change decimal(38,6), corrected_value decimal(38,6)"
    )
    return _read(spark, f"{folder}/changes", columns)
