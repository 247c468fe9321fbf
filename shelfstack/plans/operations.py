"""Storage and query-log jobs over the warehouse's telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstack.operators import telemetry
from shelfstack.plans import common
from shelfstack.sources.catalog import DISK_NODES, QUERY_LOG, QUERY_TEXT, SCAN_LOG, TABLE_STATS, read_table

# The clock of the log checks.
LOG_AS_OF = "2025-01-01 00:00:00"


def disk_usage(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.disk_usage(read_table(spark, root, DISK_NODES))


def largest_tables(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.largest_tables(read_table(spark, root, TABLE_STATS))


def compaction_candidates(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.compaction_candidates(read_table(spark, root, TABLE_STATS))


def temp_bloat(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.temp_bloat(read_table(spark, root, TABLE_STATS))


def archival_candidates(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.archival_candidates(
        read_table(spark, root, TABLE_STATS), read_table(spark, root, SCAN_LOG), LOG_AS_OF
    )


def conflict_errors(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.conflict_errors(read_table(spark, root, QUERY_LOG), LOG_AS_OF)


def reassemble_query_text(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.reassemble_text(read_table(spark, root, QUERY_TEXT))


def conflict_query_text(spark: SparkSession, root: str) -> DataFrame:
    """Full SQL of each recent serialization-conflict query, to find the conflicting jobs.

    Only the chunks of the listed queries are reassembled: the chunk table is
    semi-joined to the (small) list before grouping.
    """
    common.start(spark)
    log = read_table(spark, root, QUERY_LOG)
    failed = telemetry.conflict_errors(log, LOG_AS_OF).select("query")
    with_target = failed.join(log.select("query", "target_table"), "query", "inner")
    chunks = read_table(spark, root, QUERY_TEXT).join(failed, "query", "left_semi")
    text = telemetry.reassemble_text(chunks).select("query", "full_sql")
    return with_target.join(text, "query", "left").select("query", "target_table", "full_sql")


def recent_error_count(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.recent_error_count(read_table(spark, root, QUERY_LOG), LOG_AS_OF)


def overlapping_writers(spark: SparkSession, root: str) -> DataFrame:
    common.start(spark)
    return telemetry.overlapping_writers(read_table(spark, root, QUERY_LOG))


def conflict_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Whether loads that conflicted were rerun, and how long their tables stayed stale."""
    common.start(spark)
    return telemetry.conflict_reruns(read_table(spark, root, QUERY_LOG))
