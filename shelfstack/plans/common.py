"""Inputs shared by the plans: dimensions, bronze view, silver, merged, fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstack.operators.silver import landing_as_bronze, merge_latest, silver_transactions, typed_rows
from shelfstack.operators.star import conform_fact
from shelfstack.session import use_utc
from shelfstack.sources.catalog import LANDING, PRODUCTS, SUPPLIERS, WAREHOUSES, read_table


def start(spark: SparkSession) -> SparkSession:
    use_utc(spark)
    return spark


def warehouses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WAREHOUSES)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCTS)


def suppliers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUPPLIERS)


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return landing_as_bronze(read_table(spark, root, LANDING))


def typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_rows(bronze(spark, root), warehouses(spark, root))


def silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_transactions(bronze(spark, root), warehouses(spark, root))


def merged(spark: SparkSession, root: str) -> DataFrame:
    """Silver folded across days.

    Keeping the latest version per id over all typed rows equals folding the
    per-day silver tables (the same order picks the same winner, and NULL ids
    stay one per day), with one shuffle instead of two.
    """
    return merge_latest(typed(spark, root))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return conform_fact(merged(spark, root), products(spark, root))
