"""Quality and telemetry jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from shelfstack.plans import checks, operations
from shelfstack.plans import operations_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (operations.disk_usage, sql.DISK_USAGE_SQL, True),
    (operations.largest_tables, sql.LARGEST_TABLES_SQL, True),
    (operations.compaction_candidates, sql.COMPACTION_CANDIDATES_SQL, True),
    (operations.temp_bloat, sql.TEMP_BLOAT_SQL, True),
    (operations.archival_candidates, sql.ARCHIVAL_CANDIDATES_SQL, True),
    (operations.conflict_errors, sql.CONFLICT_ERRORS_SQL, True),
    (operations.reassemble_query_text, sql.REASSEMBLE_QUERY_TEXT_SQL, False),
    (operations.conflict_query_text, sql.CONFLICT_QUERY_TEXT_SQL, False),
    (operations.recent_error_count, sql.RECENT_ERROR_COUNT_SQL, False),
    (operations.overlapping_writers, sql.OVERLAPPING_WRITERS_SQL, False),
    (checks.check_not_null, sql.CHECK_NOT_NULL_SQL, False),
    (checks.check_unique_ids, sql.CHECK_UNIQUE_IDS_SQL, False),
    (checks.check_warehouse_refs, sql.CHECK_WAREHOUSE_REFS_SQL, False),
    (checks.quality_stats, sql.QUALITY_STATS_SQL, False),
    (checks.quality_rate_failures, sql.QUALITY_RATE_FAILURES_SQL, False),
    (checks.check_freshness, sql.CHECK_FRESHNESS_SQL, False),
    (checks.late_arrivals, sql.LATE_ARRIVALS_SQL, False),
    (operations.conflict_reruns, sql.CONFLICT_RERUNS_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, query, ordered, scale):
    import os

    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, query, ordered=ordered)


def test_schema_and_profile_match_sql(spark, data_dir):
    import os

    root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(checks.check_schema(spark, root), root, sql.CHECK_SCHEMA_SQL)
    assert_same_rows(checks.profile_table(spark, root), root, sql.PROFILE_TABLE_SQL)


def test_recluster_and_tiers_match_sql(spark, data_dir):
    import os

    from shelfstack.plans import tables
    from shelfstack.plans import warehouse_sql

    root = os.path.join(data_dir, "sf0.001")
    assert_same_rows(tables.recluster_fact(spark, root), root, warehouse_sql.RECLUSTER_FACT_SQL)
    assert_same_rows(tables.archive_cold_history(spark, root), root, warehouse_sql.ARCHIVE_COLD_HISTORY_SQL)
