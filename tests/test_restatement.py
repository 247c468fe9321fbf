"""Corrections in the monthly summary, on transactions made up for the tests."""

from __future__ import annotations

import random

from shelfstack.operators import restatement

DAYS = ("2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04")


def _rows(spark, versions):
    rows = spark.createDataFrame(versions, "ingestion_date string, transaction_id long, day string, warehouse_id int, product_id int, quantity int, unit_price int")
    return rows.selectExpr(
        "transaction_id", "cast(day as timestamp) transaction_timestamp", "warehouse_id", "product_id", "'s' sku", "'pick' transaction_type",
        "cast(quantity as decimal(18,2)) quantity", "cast(unit_price as decimal(18,2)) unit_price", "'wms' source_system", "'b' batch_id",
        "date(ingestion_date) ingestion_date",
    )


def _products(spark):
    return spark.createDataFrame([(1, "tea", 5), (2, "toys", 5)], "product_id int, product_category string, supplier_id int")


def test_a_correction_moves_between_groups(spark):
    versions = [
        (DAYS[0], 1, "2024-01-05", 7, 1, 10, 2), (DAYS[1], 1, "2024-02-05", 7, 2, 4, 2),  # moves to another month and category
        (DAYS[1], 2, "2024-01-06", 7, 1, 1, 3), (DAYS[3], 2, "2024-01-06", 7, 1, None, 3),  # an incomplete version takes it out
        (DAYS[2], 1, "2024-02-05", 7, 2, 4, 2),  # no change
    ]
    got = {(str(r["arrival_date"]), r["month"].month, r["product_category"]): tuple(map(int, tuple(r)[4:])) for r in
           restatement.summary_changes(_rows(spark, versions), _products(spark)).collect()}
    assert got == {
        (DAYS[0], 1, "tea"): (1, 10, 20, 0), (DAYS[1], 1, "tea"): (0, -9, -17, -20), (DAYS[1], 2, "toys"): (1, 4, 8, 8),
        (DAYS[3], 1, "tea"): (-1, -1, -3, -3),
    }


def test_days_one_by_one_equal_all_at_once(spark, tmp_path):
    rng = random.Random(2)
    versions = [
        (day, i, f"2024-0{rng.randint(1, 2)}-03", rng.randint(1, 2), rng.randint(1, 3), rng.choice([None, 1, 5, 9]), rng.randint(1, 3))
        for day in DAYS for i in rng.sample(range(40), 20)
    ]
    rows, products = _rows(spark, versions), _products(spark)
    whole, steps = str(tmp_path / "whole"), str(tmp_path / "steps")
    restatement.restate(rows, products, whole)
    for day in (DAYS[0], DAYS[1], DAYS[1], DAYS[2], DAYS[3], DAYS[2]):  # two days are applied again
        restatement.restate(rows.where(f"ingestion_date = '{day}'"), products, steps)
    for read in (restatement.read_changes, restatement.read_summary):
        assert sorted(map(str, read(spark, steps).collect())) == sorted(map(str, read(spark, whole).collect()))
    latest = {v[1]: v for v in versions}
    kept = [v for v in latest.values() if v[5] is not None and v[4] != 3]
    summary = restatement.read_summary(spark, steps).collect()
    assert sum(r["n_transactions"] for r in summary) == len(kept)
    assert sum(r["total_value"] for r in summary) == sum(v[5] * v[6] for v in kept)
