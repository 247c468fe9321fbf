"""Change-feed jobs' results in plain SQL over the stored ``cdc_feed`` table.

The payload is parsed with the SQL engine's own JSON functions, so these
statements check the decoding rules independently of Spark's JSON reader.
"""

DECODED_CTE = r"""
p AS (
  SELECT record_id, arrival_ts, payload,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS valid_json
  FROM cdc_feed
),
o AS (
  SELECT *, coalesce(json_type(valid_json) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS j
  FROM p
),
f AS (
  SELECT record_id, arrival_ts, payload, is_object,
    upper(trim(json_extract_string(j, '$.op'), ' ')) AS op,
    CASE WHEN json_type(j, '$.wh') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.wh') AS INTEGER) END AS wh,
    trim(json_extract_string(j, '$.sku'), ' ') AS sku_trimmed,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
         THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) END AS ts,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.qty'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.qty') AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.seq'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.seq') AS BIGINT) END AS seq
  FROM o
),
r AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_op'
         WHEN wh IS NULL THEN 'missing_wh'
         WHEN sku_trimmed IS NULL OR sku_trimmed = '' THEN 'missing_sku'
         WHEN ts IS NULL THEN 'bad_ts'
         WHEN op IN ('INSERT', 'UPDATE') AND qty IS NULL THEN 'missing_qty' END AS reason
  FROM f
),
decoded AS (
  SELECT record_id, arrival_ts, op, lower(sku_trimmed) AS sku, wh,
         CASE WHEN op <> 'DELETE' THEN qty END AS qty, ts, seq
  FROM r WHERE reason IS NULL
),
firsts AS (
  SELECT min(record_id) AS record_id, op, sku, wh, qty, ts, seq
  FROM decoded GROUP BY op, sku, wh, qty, ts, seq
)"""

WINNER_ORDER = "ts DESC, seq DESC NULLS LAST, record_id DESC"

DECODE_CDC_SQL = "WITH " + DECODED_CTE + " SELECT * FROM decoded"

CDC_REJECTS_SQL = "WITH " + DECODED_CTE + " SELECT record_id, arrival_ts, payload, reason FROM r WHERE reason IS NOT NULL"

DEDUPE_CDC_EVENTS_SQL = "WITH " + DECODED_CTE + " SELECT * FROM firsts"

CDC_EVENT_LOG_SQL = "WITH " + DECODED_CTE + """
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM decoded"""

CDC_CURRENT_STATE_SQL = "WITH " + DECODED_CTE + """
SELECT wh, sku, qty, ts, seq FROM (
  SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1)
WHERE op <> 'DELETE'"""

CDC_STATE_AS_OF_SQL = "WITH " + DECODED_CTE + """
SELECT wh, sku, qty, ts, seq FROM (
  SELECT * FROM decoded WHERE ts <= TIMESTAMPTZ '2024-12-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1)
WHERE op <> 'DELETE'"""

COMPACT_CHANGELOG_SQL = "WITH " + DECODED_CTE + """
SELECT wh, sku, CASE WHEN op <> 'DELETE' THEN qty END AS qty, ts, seq, record_id, op = 'DELETE' AS is_deleted FROM (
  SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1)
WHERE op <> 'DELETE' OR ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 1 DAY"""

COLLAPSE_CDC_BATCH_SQL = "WITH " + DECODED_CTE + """
SELECT batch_hour, wh, sku, op, qty, ts, seq, n_events FROM (
  SELECT date_trunc('hour', timezone('UTC', arrival_ts)) AS batch_hour, *,
         count(*) OVER (PARTITION BY date_trunc('hour', timezone('UTC', arrival_ts)), wh, sku) AS n_events
  FROM decoded
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', timezone('UTC', arrival_ts)), wh, sku
                             ORDER BY """ + WINNER_ORDER + """) = 1)"""

ANOMALY_ALERTS_SQL = "WITH " + DECODED_CTE + """,
ordered AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(qty) OVER w AS prev_qty
  FROM firsts WINDOW w AS (PARTITION BY wh, sku ORDER BY ts, seq NULLS FIRST, record_id)
)
SELECT record_id, wh, sku, ts, prev_qty, qty, CAST(qty - prev_qty AS INTEGER) AS jump
FROM ordered
WHERE op IN ('INSERT', 'UPDATE') AND prev_op IS NOT NULL AND prev_op <> 'DELETE' AND abs(qty - prev_qty) > 100"""

LOW_STOCK_ALERTS_SQL = "WITH " + DECODED_CTE + """
SELECT f.record_id, f.wh, f.sku, f.qty, f.ts, 10 AS threshold, 'LOW_STOCK' AS alert_type,
       w.warehouse_name, w.region
FROM firsts f LEFT JOIN dim_warehouse w ON w.warehouse_id = f.wh
WHERE f.op IN ('INSERT', 'UPDATE') AND f.qty < 10"""

_KPIS = """
SELECT to_timestamp(floor(epoch(ts) / {secs}) * {secs}) AS window_start,
       to_timestamp(floor(epoch(ts) / {secs}) * {secs} + {secs}) AS window_end, wh,
       count(*) AS n_events, count(*) FILTER (WHERE op = 'INSERT') AS n_insert,
       count(*) FILTER (WHERE op = 'UPDATE') AS n_update, count(*) FILTER (WHERE op = 'DELETE') AS n_delete,
       CAST(coalesce(sum(qty) FILTER (WHERE op IN ('INSERT', 'UPDATE')), 0) AS BIGINT) AS qty_total
FROM firsts GROUP BY 1, 2, 3"""

CDC_KPIS_5MIN_SQL = "WITH " + DECODED_CTE + _KPIS.format(secs=300)
CDC_KPIS_HOURLY_SQL = "WITH " + DECODED_CTE + _KPIS.format(secs=3600)

CURRENT_STOCK_BY_CATEGORY_SQL = "WITH " + DECODED_CTE + """,
state AS (
  SELECT wh, sku, qty FROM (
    SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1)
  WHERE op <> 'DELETE'
),
products AS (SELECT DISTINCT ON (lower(sku)) lower(sku) AS sku, product_category FROM dim_product)
SELECT s.wh, w.region, p.product_category, count(*) AS n_skus, sum(CAST(s.qty AS BIGINT)) AS total_qty,
       count(*) FILTER (WHERE s.qty < 10) AS low_stock_skus
FROM state s LEFT JOIN products p ON p.sku = s.sku LEFT JOIN dim_warehouse w ON w.warehouse_id = s.wh
GROUP BY 1, 2, 3"""

APPLY_RETENTION_SQL = "WITH " + DECODED_CTE + """,
dated AS (
  SELECT 'cdc' AS stream, 30 AS retention_days, CAST(timezone('UTC', ts) AS DATE) AS d FROM decoded
  UNION ALL SELECT 'deliveries', 90, CAST(timezone('UTC', ts) AS DATE) FROM supplier_deliveries
  UNION ALL SELECT 'fulfillment', 30, CAST(timezone('UTC', ts) AS DATE) FROM order_fulfillment
)
SELECT stream, retention_days,
       count(*) FILTER (WHERE d >= DATE '2025-01-01' - retention_days) AS kept_rows,
       count(*) FILTER (WHERE d < DATE '2025-01-01' - retention_days) AS expired_rows
FROM dated GROUP BY 1, 2"""

RESTOCK_ALERT_STREAM_SQL = "WITH " + DECODED_CTE.replace("FROM cdc_feed", "FROM cdc_feed WHERE arrival_ts >= TIMESTAMPTZ '2024-12-20 00:00:00+00'") + """,
ordered AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(qty) OVER w AS prev_qty
  FROM firsts WINDOW w AS (PARTITION BY wh, sku ORDER BY ts, seq NULLS FIRST, record_id)
),
raised AS (
  SELECT *, 'LOW_STOCK' AS alert_type FROM ordered WHERE op <> 'DELETE' AND qty < 10
  UNION ALL
  SELECT *, 'ANOMALY' FROM ordered WHERE op <> 'DELETE' AND prev_op <> 'DELETE' AND abs(qty - prev_qty) > 100
)
SELECT record_id, alert_type, wh, sku, qty, ts FROM raised
WHERE CAST(timezone('UTC', ts) AS DATE) >= DATE '2024-12-25'"""

RECOVER_STOCK_AFTER_FAILOVER_SQL = "WITH " + DECODED_CTE + """,
then_held AS (
  SELECT * FROM decoded WHERE arrival_ts <= TIMESTAMPTZ '2024-12-20 08:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1
),
now_held AS (
  SELECT * FROM decoded WHERE arrival_ts <= TIMESTAMPTZ '2024-12-20 15:30:00+00'
  QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1
)
SELECT wh, sku, s.qty AS snapshot_qty, n.qty AS recovered_qty
FROM (SELECT * FROM then_held WHERE op <> 'DELETE') s FULL JOIN (SELECT * FROM now_held WHERE op <> 'DELETE') n USING (wh, sku)"""
