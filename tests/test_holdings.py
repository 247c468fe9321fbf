"""Stock carried through quiet months, on positions made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from shelfstack.operators import holdings

POSITIONS = "snapshot_date string, warehouse_id int, product_id int, quantity_on_hand decimal(18,2), unit_cost decimal(18,4)"


def _held(spark, rows, last_month="2024-06-01"):
    positions = spark.createDataFrame(rows, POSITIONS).selectExpr("* except (snapshot_date)", "date(snapshot_date) snapshot_date")
    return holdings.monthly_holdings(positions, last_month)


def test_a_level_holds_until_the_next_one(spark):
    rows = [("2024-01-30", 1, 1, D(5), D(2)), ("2024-03-31", 1, 1, D(-3), None), ("2024-04-01", 1, 1, D(8), None), ("2024-07-01", 1, 1, D(9), D(1))]
    got = sorted(tuple(r) for r in _held(spark, rows).selectExpr("string(month)", "int(quantity_on_hand)", "int(unit_cost)", "n_days", "at_month_end").collect())
    assert got == [
        ("2024-01-01", 5, 2, 2, True), ("2024-02-01", 5, 2, 29, True), ("2024-03-01", -3, 2, 1, True), ("2024-03-01", 5, 2, 30, False),
        ("2024-04-01", 8, 2, 30, True), ("2024-05-01", 8, 2, 31, True), ("2024-06-01", 8, 2, 30, True),
    ]


def test_stock_without_a_cost_has_no_value_yet(spark):
    rows = [("2024-05-02", 1, 1, D(5), None), ("2024-06-02", 1, 1, D(5), D(3)), ("2024-05-09", 1, 2, D(4), None), ("2024-06-30", 1, 9, D(4), D(1))]
    products = spark.createDataFrame([(1, "toys"), (2, "tea")], "product_id int, product_category string")
    got = {(r["month"].month, r["product_category"]): r["inventory_value"] for r in holdings.month_end_value(_held(spark, rows), products).collect()}
    assert got == {(5, "toys"): None, (6, "toys"): 15, (5, "tea"): None, (6, "tea"): None}


def test_untouched_stock_counts_in_turnover(spark):
    rows = [("2024-05-01", 1, 1, D(10), None)]
    products = spark.createDataFrame([(1, "toys")], "product_id int, product_category string")
    sold = spark.createDataFrame([(1, 1, "pick", 5)], "warehouse_id int, product_id int, transaction_type string, quantity int").selectExpr(
        "*", "timestamp'2024-05-09 10:00:00' transaction_timestamp"
    )
    got = sorted((r["month"].month, r["units_picked"], r["avg_on_hand"], r["turnover"]) for r in holdings.inventory_turnover(_held(spark, rows), sold, products).collect())
    assert got == [(5, 5, 10.0, 0.5), (6, 0, 10.0, 0.0)]
