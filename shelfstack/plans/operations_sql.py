"""Telemetry and quality jobs' results in plain SQL over the stored tables."""

from shelfstack.plans.warehouse_sql import LATEST_FIRST, SILVER_CTE, TYPED_ROWS_CTE

DISK_USAGE_SQL = """
SELECT node, diskno, used, capacity,
       CASE WHEN capacity <> 0 THEN CAST(round(CAST(used AS DECIMAL(38,10)) * 100 / capacity, 2) AS DOUBLE) END AS percent_used
FROM disk_nodes
ORDER BY percent_used DESC NULLS LAST, node, diskno"""

LARGEST_TABLES_SQL = """
SELECT table_id, schema_name, table_name, size_mb,
       CAST(round(CAST(size_mb AS DECIMAL(38,10)) / 1024, 2) AS DOUBLE) AS size_gb, tbl_rows
FROM table_stats
WHERE schema_name NOT IN ('pg_catalog', 'information_schema')
ORDER BY size_mb DESC, table_id
LIMIT 20"""

COMPACTION_CANDIDATES_SQL = """
SELECT table_id, schema_name, table_name, unsorted, vacuum_sort_benefit
FROM table_stats WHERE unsorted > 5
ORDER BY vacuum_sort_benefit DESC NULLS LAST, table_id"""

TEMP_BLOAT_SQL = """
SELECT table_id, schema_name, table_name, tbl_rows, size_mb, unsorted
FROM table_stats
WHERE tbl_rows > 0 AND (table_name ILIKE '%temp%' OR table_name ILIKE '%worktable%' OR table_name ILIKE '%internal%')
ORDER BY size_mb DESC, table_id"""

ARCHIVAL_CANDIDATES_SQL = """
WITH last_scan AS (
  SELECT tbl, max(endtime) AS last_scan_time FROM scan_log
  WHERE starttime >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 180 DAY GROUP BY tbl
)
SELECT t.table_id, t.schema_name, t.table_name, t.size_mb / 1024.0 AS size_gb, t.tbl_rows,
       s.last_scan_time,
       CAST(DATE '2025-01-01' - CAST(timezone('UTC', s.last_scan_time) AS DATE) AS INTEGER) AS days_since_last_scan
FROM table_stats t LEFT JOIN last_scan s ON s.tbl = t.table_id
WHERE t.schema_name NOT IN ('pg_catalog', 'information_schema') AND t.size_mb / 1024.0 >= 10
  AND (s.last_scan_time IS NULL OR s.last_scan_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAY)
ORDER BY s.last_scan_time ASC NULLS FIRST, size_gb DESC, t.table_id
LIMIT 20"""

CONFLICT_ERRORS_SQL = """
SELECT query, starttime, endtime, usename, left(err_reason, 200) AS err_reason
FROM query_log
WHERE starttime >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 6 HOUR AND err_reason ILIKE '%serializ%'
ORDER BY starttime DESC, query"""

REASSEMBLE_QUERY_TEXT_SQL = """
WITH parts AS (SELECT DISTINCT ON (query, sequence) query, sequence, text FROM query_text)
SELECT query, string_agg(text, '' ORDER BY sequence) AS full_sql, count(*) AS n_chunks
FROM parts GROUP BY query"""

CONFLICT_QUERY_TEXT_SQL = """
WITH parts AS (SELECT DISTINCT ON (query, sequence) query, sequence, text FROM query_text),
texts AS (SELECT query, string_agg(text, '' ORDER BY sequence) AS full_sql FROM parts GROUP BY query)
SELECT q.query, q.target_table, t.full_sql
FROM query_log q LEFT JOIN texts t ON t.query = q.query
WHERE q.starttime >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 6 HOUR AND q.err_reason ILIKE '%serializ%'"""

RECENT_ERROR_COUNT_SQL = """
SELECT count(*) AS n_errors FROM query_log
WHERE err_reason ILIKE '%serializ%'
  AND endtime > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 MINUTE
  AND endtime <= TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

OVERLAPPING_WRITERS_SQL = """
SELECT a.query AS query_a, b.query AS query_b, a.target_table,
       greatest(a.starttime, b.starttime) AS overlap_start, least(a.endtime, b.endtime) AS overlap_end
FROM query_log a JOIN query_log b
  ON a.target_table = b.target_table AND a.query < b.query
 AND a.starttime < b.endtime AND b.starttime < a.endtime"""

CHECK_NOT_NULL_SQL = "WITH " + SILVER_CTE + """
SELECT column_name, ingestion_date, source_file, transaction_id FROM (
  SELECT 'transaction_id' AS column_name, * FROM silver WHERE transaction_id IS NULL
  UNION ALL SELECT 'transaction_timestamp', * FROM silver WHERE transaction_timestamp IS NULL
  UNION ALL SELECT 'warehouse_id', * FROM silver WHERE warehouse_id IS NULL
  UNION ALL SELECT 'product_id', * FROM silver WHERE product_id IS NULL
  UNION ALL SELECT 'quantity', * FROM silver WHERE quantity IS NULL)"""

CHECK_UNIQUE_IDS_SQL = "WITH " + SILVER_CTE + """
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT ingestion_date) AS n_days
FROM silver WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_WAREHOUSE_REFS_SQL = "WITH " + SILVER_CTE + """
SELECT warehouse_id, count(*) AS n_rows, min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
FROM merged WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM dim_warehouse)
GROUP BY 1"""

_STATS = """
  SELECT ingestion_date, count(*) AS total_records,
         count(*) - count(DISTINCT transaction_id) AS duplicate_records,
         count_if(has_null_in_critical_cols) AS null_records,
         (count(*) - count(DISTINCT transaction_id)) / count(*) AS duplicate_rate,
         count_if(has_null_in_critical_cols) / count(*) AS null_rate"""

QUALITY_STATS_SQL = "WITH " + SILVER_CTE + """
SELECT ingestion_date, stage, total_records, duplicate_records, null_records, duplicate_rate, null_rate FROM (
  """ + _STATS + """, 'before' AS stage FROM flagged GROUP BY 1
  UNION ALL """ + _STATS + """, 'after' AS stage FROM silver GROUP BY 1)"""

QUALITY_RATE_FAILURES_SQL = "WITH " + SILVER_CTE + """, stats AS (""" + _STATS + """ FROM silver GROUP BY 1)
SELECT ingestion_date, 'duplicate_rate_exceeded' AS test_name, duplicate_rate AS metric_value FROM stats WHERE duplicate_rate > 0.001
UNION ALL
SELECT ingestion_date, 'null_rate_exceeded', null_rate FROM stats WHERE null_rate > 0.01"""

CHECK_FRESHNESS_SQL = """
WITH policy(source_system, max_age) AS (VALUES ('wms', INTERVAL 15 MINUTE), ('ecommerce', INTERVAL 1 HOUR), ('erp', INTERVAL 1 DAY)),
newest AS (
  SELECT source_system, max(arrived_at) AS last_arrival FROM landing_txn
  WHERE arrived_at <= TIMESTAMPTZ '2024-12-31 12:00:00+00' GROUP BY 1)
SELECT p.source_system, n.last_arrival,
       CAST((epoch_us(TIMESTAMPTZ '2024-12-31 12:00:00+00') - epoch_us(n.last_arrival)) // 60000000 AS BIGINT) AS age_minutes
FROM policy p LEFT JOIN newest n USING (source_system)
WHERE n.last_arrival IS NULL OR n.last_arrival < TIMESTAMPTZ '2024-12-31 12:00:00+00' - p.max_age"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT source_system, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
         CASE WHEN regexp_full_match(timestamp_string, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(timestamp_string, '%Y-%m-%d %H:%M:%S') AS DATE) END AS event_date
  FROM landing_txn)
SELECT source_system, arrival_date, count(*) AS total_rows,
       coalesce(count_if(event_date < arrival_date), 0) AS late_rows,
       CAST(coalesce(max(CASE WHEN event_date < arrival_date THEN arrival_date - event_date END), 0) AS INTEGER) AS max_lag_days,
       coalesce(count_if(event_date IS NULL), 0) AS unparsed_rows
FROM r GROUP BY 1, 2"""

CHECK_SCHEMA_SQL = "WITH " + TYPED_ROWS_CTE.replace(
    "    l.source_file AS batch_id\n  FROM landing_txn l",
    "    l.source_file AS batch_id, l.transaction_id AS raw_id, l.timestamp_string AS raw_ts,\n"
    "    l.warehouse_id AS raw_wh, l.product_id AS raw_pid, l.quantity AS raw_qty, l.unit_price AS raw_price\n"
    "  FROM landing_txn l",
) + """,
merged AS (
  SELECT * FROM flagged
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id, CASE WHEN transaction_id IS NULL THEN ingestion_date END
    ORDER BY """ + LATEST_FIRST + """) = 1
),
checks AS (
  SELECT 'transaction_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_values,
         count(*) FILTER (WHERE raw_id IS NOT NULL AND transaction_id IS NULL) AS bad_type, 0 AS too_long FROM merged
  UNION ALL SELECT 'transaction_timestamp', count(*), count(*) FILTER (WHERE transaction_timestamp IS NULL),
         count(*) FILTER (WHERE raw_ts IS NOT NULL AND transaction_timestamp IS NULL), 0 FROM merged
  UNION ALL SELECT 'warehouse_id', count(*), count(*) FILTER (WHERE warehouse_id IS NULL),
         count(*) FILTER (WHERE raw_wh IS NOT NULL AND warehouse_id IS NULL), 0 FROM merged
  UNION ALL SELECT 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL),
         count(*) FILTER (WHERE raw_pid IS NOT NULL AND product_id IS NULL), 0 FROM merged
  UNION ALL SELECT 'sku', count(*), count(*) FILTER (WHERE sku IS NULL), 0, count(*) FILTER (WHERE length(sku) > 50) FROM merged
  UNION ALL SELECT 'transaction_type', count(*), count(*) FILTER (WHERE transaction_type IS NULL), 0,
         count(*) FILTER (WHERE length(transaction_type) > 20) FROM merged
  UNION ALL SELECT 'quantity', count(*), count(*) FILTER (WHERE quantity IS NULL),
         count(*) FILTER (WHERE raw_qty IS NOT NULL AND quantity IS NULL), 0 FROM merged
  UNION ALL SELECT 'unit_price', count(*), count(*) FILTER (WHERE unit_price IS NULL),
         count(*) FILTER (WHERE raw_price IS NOT NULL AND unit_price IS NULL), 0 FROM merged
  UNION ALL SELECT 'source_system', count(*), count(*) FILTER (WHERE source_system IS NULL), 0,
         count(*) FILTER (WHERE length(source_system) > 30) FROM merged
)
SELECT column_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_values AS BIGINT) AS null_values,
       CAST(bad_type AS BIGINT) AS bad_type, CAST(too_long AS BIGINT) AS too_long FROM checks"""

_PROFILE_TEXT = """
  SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_count,
         count(DISTINCT {c}) AS distinct_count, min({c}) AS min_value, max({c}) AS max_value FROM landing_txn"""

PROFILE_TABLE_SQL = " UNION ALL ".join(
    [_PROFILE_TEXT.format(c=c) for c in [
        "transaction_id", "timestamp_string", "warehouse_id", "product_id", "sku", "transaction_type",
        "quantity", "unit_price", "currency", "source_system", "source_file"]]
    + ["""
  SELECT 'arrived_at', count(*), count(*) - count(arrived_at), count(DISTINCT arrived_at),
         strftime(timezone('UTC', min(arrived_at)), '%Y-%m-%d %H:%M:%S.%f'),
         strftime(timezone('UTC', max(arrived_at)), '%Y-%m-%d %H:%M:%S.%f') FROM landing_txn"""]
)

CONFLICT_RERUNS_SQL = """
SELECT f.query, f.usename, f.target_table, f.endtime AS failed_at, r.query AS rerun_query, r.endtime AS recovered_at,
       (epoch_us(r.endtime) - epoch_us(f.endtime)) / 60000000.0 AS stale_minutes
FROM query_log f LEFT JOIN query_log r
  ON r.status = 'success' AND r.userid = f.userid AND r.target_table = f.target_table AND r.starttime >= f.endtime
WHERE f.target_table IS NOT NULL AND f.err_reason ILIKE '%serializ%'
QUALIFY row_number() OVER (PARTITION BY f.query ORDER BY r.starttime, r.query) = 1"""
