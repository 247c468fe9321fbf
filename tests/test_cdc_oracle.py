"""Change-feed jobs against plain SQL that parses the payloads itself."""

from __future__ import annotations

import os

import pytest

from shelfstack.plans import cdc_sql as sql
from shelfstack.plans import streams
from tests.oracle import assert_same_rows

CASES = [
    (streams.decode_cdc, sql.DECODE_CDC_SQL),
    (streams.cdc_rejects, sql.CDC_REJECTS_SQL),
    (streams.dedupe_cdc_events, sql.DEDUPE_CDC_EVENTS_SQL),
    (streams.cdc_event_log, sql.CDC_EVENT_LOG_SQL),
    (streams.cdc_current_state, sql.CDC_CURRENT_STATE_SQL),
    (streams.cdc_state_as_of, sql.CDC_STATE_AS_OF_SQL),
    (streams.compact_changelog, sql.COMPACT_CHANGELOG_SQL),
    (streams.collapse_cdc_batch, sql.COLLAPSE_CDC_BATCH_SQL),
    (streams.anomaly_alerts, sql.ANOMALY_ALERTS_SQL),
    (streams.low_stock_alerts, sql.LOW_STOCK_ALERTS_SQL),
    (streams.cdc_kpis_5min, sql.CDC_KPIS_5MIN_SQL),
    (streams.cdc_kpis_hourly, sql.CDC_KPIS_HOURLY_SQL),
    (streams.current_stock_by_category, sql.CURRENT_STOCK_BY_CATEGORY_SQL),
    (streams.apply_retention, sql.APPLY_RETENTION_SQL),
    (streams.restock_alert_stream, sql.RESTOCK_ALERT_STREAM_SQL),
    (streams.recover_stock_after_failover, sql.RECOVER_STOCK_AFTER_FAILOVER_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, query):
    root = os.path.join(data_dir, "sf0.01")
    assert assert_same_rows(job(spark, root), root, query) > 0
