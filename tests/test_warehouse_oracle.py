"""Warehouse jobs against their plain-SQL statements on real tables."""

from __future__ import annotations

import pytest

from shelfstack.plans import warehouse as jobs
from shelfstack.plans import warehouse_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("silver_transactions", sql.SILVER_TRANSACTIONS_SQL, False),
    ("silver_merge_upsert", sql.SILVER_MERGE_UPSERT_SQL, False),
    ("conform_fact", sql.CONFORM_FACT_SQL, False),
    ("monthly_report", sql.MONTHLY_REPORT_SQL, True),
    ("monthly_inventory_view", sql.MONTHLY_INVENTORY_VIEW_SQL, False),
    ("report_from_summary", sql.REPORT_FROM_SUMMARY_SQL, True),
    ("monthly_category_summary", sql.MONTHLY_CATEGORY_SUMMARY_SQL, False),
    ("yoy_trend", sql.YOY_TREND_SQL, False),
    ("daily_positions", sql.DAILY_POSITIONS_SQL, False),
    ("gold_daily_snapshot", sql.GOLD_DAILY_SNAPSHOT_SQL, False),
    ("reorder_list_latest", sql.REORDER_LIST_LATEST_SQL, True),
    ("stockout_risk_counts", sql.STOCKOUT_RISK_COUNTS_SQL, False),
    ("quality_flags_by_source", sql.QUALITY_FLAGS_BY_SOURCE_SQL, False),
    ("fiscal_period_report", sql.FISCAL_PERIOD_REPORT_SQL, False),
    ("inventory_turnover", sql.INVENTORY_TURNOVER_SQL, False),
    ("restate_monthly_summary", sql.RESTATE_MONTHLY_SUMMARY_SQL, False),
    ("inventory_value_trend", sql.INVENTORY_VALUE_TREND_SQL, False),
    ("warehouse_capacity_use", sql.WAREHOUSE_CAPACITY_USE_SQL, False),
]


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_small, name, query, ordered):
    df = getattr(jobs, name)(spark, sf_small)
    n = assert_same_rows(df, sf_small, query, ordered=ordered)
    assert n > 0
