"""The warehouse jobs' results stated in plain SQL over the stored tables.

Each constant is a self-contained query over tables registered under their
own names (``landing_txn``, ``dim_warehouse``, ``dim_product``).  The test
suite runs them on an independent SQL engine and compares the rows with the
Spark jobs.  Timestamps are read in UTC.
"""

# Landing rows typed as silver, before deduplication.
TYPED_ROWS_CTE = """
typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(l.transaction_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(l.transaction_id, ' ') AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(l.timestamp_string, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(l.timestamp_string, '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp,
    CASE WHEN regexp_full_match(trim(l.warehouse_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(l.warehouse_id, ' ') AS INTEGER) END AS warehouse_id,
    CASE WHEN regexp_full_match(trim(l.product_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(l.product_id, ' ') AS INTEGER) END AS product_id,
    lower(trim(l.sku, ' ')) AS sku,
    lower(trim(l.transaction_type, ' ')) AS transaction_type,
    TRY_CAST(l.quantity AS DECIMAL(18,2)) AS quantity,
    TRY_CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price,
    coalesce(l.currency, 'USD') AS currency,
    timezone('UTC', l.arrived_at) AS ingestion_timestamp,
    CAST(timezone('UTC', l.arrived_at) AS DATE) AS ingestion_date,
    l.source_system,
    l.source_file,
    l.source_file AS batch_id
  FROM landing_txn l
),
flagged AS (
  SELECT t.*,
    coalesce(t.quantity < 0, false) AS is_negative_qty,
    t.warehouse_id IS NULL AS is_missing_warehouse_id,
    t.product_id IS NULL AS is_missing_product_id,
    (t.sku IS NULL OR t.sku = '') AS is_missing_sku,
    (t.transaction_id IS NULL OR t.transaction_timestamp IS NULL OR t.warehouse_id IS NULL
     OR t.product_id IS NULL OR t.quantity IS NULL) AS has_null_in_critical_cols,
    (t.warehouse_id IS NULL OR t.warehouse_id NOT IN (SELECT warehouse_id FROM dim_warehouse)) AS is_invalid_warehouse_id
  FROM typed t
)"""

LATEST_FIRST = """ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
    transaction_id DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    product_id DESC NULLS LAST, sku DESC NULLS LAST, transaction_type DESC NULLS LAST,
    quantity DESC NULLS LAST, unit_price DESC NULLS LAST, currency DESC NULLS LAST,
    source_system DESC NULLS LAST, batch_id DESC NULLS LAST"""

SILVER_CTE = TYPED_ROWS_CTE + """,
silver AS (
  SELECT * FROM flagged
  QUALIFY row_number() OVER (PARTITION BY ingestion_date, transaction_id ORDER BY """ + LATEST_FIRST + """) = 1
),
merged AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id, CASE WHEN transaction_id IS NULL THEN ingestion_date END
    ORDER BY """ + LATEST_FIRST + """) = 1
)"""

FACT_CTE = SILVER_CTE + """,
fact AS (
  SELECT m.transaction_id, m.transaction_timestamp, m.warehouse_id, m.product_id, m.sku,
         p.supplier_id, m.transaction_type, m.quantity,
         CAST(m.unit_price AS DECIMAL(18,4)) AS unit_cost,
         CAST(m.quantity * CAST(m.unit_price AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS total_value,
         m.source_system, m.batch_id
  FROM merged m JOIN dim_product p ON m.product_id = p.product_id
  WHERE m.transaction_id IS NOT NULL AND m.transaction_timestamp IS NOT NULL
    AND m.warehouse_id IS NOT NULL AND m.quantity IS NOT NULL AND m.unit_price IS NOT NULL
    AND m.sku IS NOT NULL AND length(m.sku) BETWEEN 1 AND 50
    AND m.transaction_type IS NOT NULL AND length(m.transaction_type) <= 20
)"""

SILVER_TRANSACTIONS_SQL = "WITH " + SILVER_CTE + """
SELECT transaction_id, transaction_timestamp, warehouse_id, product_id, sku, transaction_type,
       quantity, unit_price, currency, ingestion_timestamp, ingestion_date, source_system,
       source_file, batch_id, is_negative_qty, is_missing_warehouse_id, is_missing_product_id,
       is_missing_sku, has_null_in_critical_cols, is_invalid_warehouse_id
FROM silver"""

SILVER_MERGE_UPSERT_SQL = "WITH " + SILVER_CTE + """
SELECT transaction_id, transaction_timestamp, warehouse_id, product_id, sku, transaction_type,
       quantity, unit_price, currency, ingestion_timestamp, ingestion_date, source_file,
       is_negative_qty, has_null_in_critical_cols, is_invalid_warehouse_id
FROM merged"""

CONFORM_FACT_SQL = "WITH " + FACT_CTE + " SELECT * FROM fact"

MONTHLY_REPORT_SQL = "WITH " + FACT_CTE + """
SELECT w.warehouse_name, p.product_category,
       CAST(date_trunc('month', f.transaction_timestamp) AS DATE) AS month,
       CAST(sum(f.quantity) AS DECIMAL(38,2)) AS total_quantity,
       CAST(sum(f.quantity * f.unit_cost) AS DECIMAL(38,6)) AS total_value
FROM fact f
JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
JOIN dim_product p ON f.product_id = p.product_id
WHERE f.transaction_timestamp >= TIMESTAMP '2023-01-01 00:00:00' AND w.region = 'North America'
GROUP BY 1, 2, 3
ORDER BY month DESC, total_value DESC, warehouse_name, product_category"""

MONTHLY_INVENTORY_VIEW_SQL = "WITH " + FACT_CTE + """
SELECT f.warehouse_id, w.warehouse_name, f.product_id, p.product_category,
       CAST(date_trunc('month', f.transaction_timestamp) AS DATE) AS month,
       CAST(sum(f.quantity) AS DECIMAL(38,2)) AS total_quantity,
       CAST(sum(f.quantity * f.unit_cost) AS DECIMAL(38,6)) AS total_value
FROM fact f
JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
JOIN dim_product p ON f.product_id = p.product_id
WHERE f.transaction_timestamp >= TIMESTAMP '2023-01-01 00:00:00' AND w.region = 'North America'
GROUP BY 1, 2, 3, 4, 5"""

REPORT_FROM_SUMMARY_SQL = MONTHLY_REPORT_SQL

CATEGORY_MONTHS_CTE = FACT_CTE + """,
category_months AS (
  SELECT CAST(date_trunc('month', f.transaction_timestamp) AS DATE) AS month, f.warehouse_id,
         p.product_category,
         CAST(sum(f.quantity) AS DECIMAL(38,2)) AS total_quantity,
         CAST(sum(f.quantity * f.unit_cost) AS DECIMAL(38,6)) AS total_value,
         count(*) AS n_transactions
  FROM fact f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2, 3
)"""

MONTHLY_CATEGORY_SUMMARY_SQL = "WITH " + CATEGORY_MONTHS_CTE + """
SELECT * FROM category_months WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-12-01'"""

YOY_TREND_SQL = "WITH " + CATEGORY_MONTHS_CTE + """
SELECT c.month, c.warehouse_id, c.product_category, c.total_value AS value,
       p.total_value AS prior_year_value,
       CAST(c.total_value - p.total_value AS DECIMAL(38,6)) AS yoy_change,
       CASE WHEN p.total_value <> 0
            THEN 100.0 * CAST(CAST(c.total_value - p.total_value AS DECIMAL(38,6)) AS DOUBLE)
                 / CAST(p.total_value AS DOUBLE) END AS yoy_pct
FROM category_months c
LEFT JOIN category_months p
  ON p.warehouse_id = c.warehouse_id AND p.product_category = c.product_category
 AND p.month = c.month - INTERVAL 12 MONTH
WHERE c.month BETWEEN DATE '2022-01-01' AND DATE '2024-12-01'"""

POSITIONS_CTE = SILVER_CTE + """,
moves AS (
  SELECT CAST(transaction_timestamp AS DATE) AS snapshot_date, warehouse_id, product_id,
         transaction_type, quantity, unit_price, transaction_timestamp, transaction_id
  FROM merged
  WHERE transaction_timestamp IS NOT NULL AND warehouse_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND transaction_type IN ('receipt', 'pick', 'adjustment')
),
daily AS (
  SELECT snapshot_date, warehouse_id, product_id,
         sum(CASE transaction_type WHEN 'receipt' THEN quantity WHEN 'pick' THEN -quantity ELSE quantity END) AS net,
         sum(CASE WHEN transaction_type = 'pick' THEN quantity ELSE 0 END) AS picked,
         arg_max(unit_price, (transaction_timestamp, transaction_id)) FILTER (WHERE unit_price IS NOT NULL) AS last_price
  FROM moves GROUP BY 1, 2, 3
),
positions AS (
  SELECT snapshot_date, warehouse_id, product_id,
    CAST(sum(net) OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS quantity_on_hand,
    CAST(last_price AS DECIMAL(18,4)) AS unit_cost,
    CAST(trunc(CAST(sum(picked) OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date
         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) * 1000000 / 7) / 1000000
         AS DECIMAL(18,6)) AS avg_daily_sales_7d
  FROM daily
),
gold AS (
  SELECT snapshot_date, warehouse_id, product_id,
    CAST(sum(quantity_on_hand) AS DECIMAL(38,2)) AS total_quantity,
    CAST(avg(unit_cost) AS DECIMAL(18,4)) AS avg_unit_cost,
    CAST(sum(quantity_on_hand * unit_cost) AS DECIMAL(38,6)) AS total_value,
    CAST(avg(avg_daily_sales_7d) AS DECIMAL(18,6)) AS avg_daily_sales_7d
  FROM positions GROUP BY 1, 2, 3
),
snapshot AS (
  SELECT g.*,
    CASE WHEN avg_daily_sales_7d > 0 THEN CAST(total_quantity AS DOUBLE) / CAST(avg_daily_sales_7d AS DOUBLE) END AS days_of_supply,
    coalesce(CASE WHEN avg_daily_sales_7d > 0 THEN total_quantity < 7 * avg_daily_sales_7d END, false) AS reorder_flag,
    CASE WHEN avg_daily_sales_7d IS NULL OR avg_daily_sales_7d <= 0 THEN 'UNKNOWN'
         WHEN total_quantity < 3 * avg_daily_sales_7d THEN 'HIGH'
         WHEN total_quantity < 7 * avg_daily_sales_7d THEN 'MEDIUM'
         ELSE 'LOW' END AS stockout_risk
  FROM gold g
)"""

DAILY_POSITIONS_SQL = "WITH " + POSITIONS_CTE + " SELECT * FROM positions"

GOLD_DAILY_SNAPSHOT_SQL = "WITH " + POSITIONS_CTE + " SELECT * FROM snapshot"

REORDER_LIST_LATEST_SQL = "WITH " + POSITIONS_CTE + """
SELECT s.warehouse_id, s.product_id, s.snapshot_date, w.warehouse_name, w.region, p.sku,
       p.product_category, s.total_quantity, s.avg_daily_sales_7d, s.days_of_supply, s.stockout_risk
FROM (SELECT * FROM snapshot
      QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC) = 1) s
LEFT JOIN dim_warehouse w ON s.warehouse_id = w.warehouse_id
LEFT JOIN dim_product p ON s.product_id = p.product_id
WHERE s.reorder_flag
ORDER BY s.days_of_supply, s.warehouse_id, s.product_id"""

STOCKOUT_RISK_COUNTS_SQL = "WITH " + POSITIONS_CTE + """
SELECT s.snapshot_date, w.region, s.stockout_risk, count(*) AS n_keys,
       CAST(sum(s.total_value) AS DECIMAL(38,6)) AS total_value
FROM snapshot s LEFT JOIN dim_warehouse w ON s.warehouse_id = w.warehouse_id
GROUP BY 1, 2, 3"""

QUALITY_FLAGS_BY_SOURCE_SQL = "WITH " + SILVER_CTE + """
SELECT source_system, ingestion_date, count(*) AS n_rows,
       count_if(is_negative_qty) AS negative_qty, count_if(is_missing_warehouse_id) AS missing_warehouse,
       count_if(is_missing_product_id) AS missing_product, count_if(is_missing_sku) AS missing_sku,
       count_if(has_null_in_critical_cols) AS critical_nulls, count_if(is_invalid_warehouse_id) AS invalid_warehouse
FROM silver GROUP BY 1, 2"""

FISCAL_PERIOD_REPORT_SQL = "WITH " + FACT_CTE + """,
cal AS (
  SELECT CAST(d AS DATE) AS date_value,
         year(d) + CASE WHEN month(d) >= 2 THEN 1 ELSE 0 END AS fiscal_year,
         ((month(d) - 2 + 12) % 12) + 1 AS fiscal_period,
         isodow(d) >= 6 AS is_weekend
  FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
)
SELECT c.fiscal_year, c.fiscal_period, w.region,
       CAST(sum(f.quantity) AS DECIMAL(38,2)) AS total_quantity,
       CAST(sum(f.quantity * f.unit_cost) AS DECIMAL(38,6)) AS total_value,
       CAST(coalesce(sum(CASE WHEN c.is_weekend THEN f.quantity * f.unit_cost END), 0) AS DECIMAL(38,6)) AS weekend_value,
       count(*) AS n_transactions
FROM fact f
JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id
JOIN cal c ON c.date_value = CAST(f.transaction_timestamp AS DATE)
GROUP BY 1, 2, 3"""

# The monthly category summary over all months: what an incremental refresh must equal.
MONTHLY_CATEGORY_SUMMARY_ALL_MONTHS_SQL = "WITH " + CATEGORY_MONTHS_CTE + " SELECT * FROM category_months"

FULL_HISTORY_MONTHLY_SQL = "WITH " + FACT_CTE + """
SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, warehouse_id,
       CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity,
       CAST(sum(quantity * unit_cost) AS DECIMAL(38,6)) AS total_value, count(*) AS n_transactions
FROM fact GROUP BY 1, 2"""

RECLUSTER_FACT_SQL = "WITH " + FACT_CTE + """
SELECT transaction_id, transaction_timestamp, warehouse_id, product_id, sku, supplier_id, transaction_type,
       quantity, unit_cost, total_value, source_system FROM fact"""

ARCHIVE_COLD_HISTORY_SQL = "WITH " + FACT_CTE + """
SELECT transaction_id, transaction_timestamp, warehouse_id, product_id, quantity, unit_cost,
       CASE WHEN transaction_timestamp < TIMESTAMP '2022-01-01 00:00:00' THEN 'cold' ELSE 'hot' END AS tier
FROM fact"""

# Every month beside every position: simple, and slow on much data.
HOLDINGS_CTE = POSITIONS_CTE + """,
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
levels AS (
  SELECT p.*, d.product_category,
         lead(snapshot_date, 1, DATE '2025-01-01') OVER (PARTITION BY warehouse_id, p.product_id ORDER BY snapshot_date) AS until
  FROM positions p JOIN dim_product d ON d.product_id = p.product_id)"""

INVENTORY_VALUE_TREND_SQL = "WITH " + HOLDINGS_CTE + """,
costs AS (SELECT warehouse_id, product_id, snapshot_date, unit_cost FROM positions WHERE unit_cost IS NOT NULL),
held AS (
  SELECT month, warehouse_id, product_id, product_category, quantity_on_hand, last_day(month) AS day
  FROM levels JOIN months ON last_day(month) >= snapshot_date AND last_day(month) < until),
by_category AS (
  SELECT month, h.warehouse_id, product_category, CAST(sum(quantity_on_hand * unit_cost) AS DECIMAL(38,6)) AS value
  FROM held h ASOF LEFT JOIN costs c
    ON c.warehouse_id = h.warehouse_id AND c.product_id = h.product_id AND c.snapshot_date <= h.day
  GROUP BY 1, 2, 3)
SELECT n.month, n.warehouse_id, n.product_category, n.value AS inventory_value, p.value AS prior_year_value,
       CAST(n.value - p.value AS DECIMAL(38,6)) AS yoy_change,
       CASE WHEN p.value <> 0 THEN 100.0 * CAST(n.value - p.value AS DOUBLE) / CAST(p.value AS DOUBLE) END AS yoy_pct
FROM by_category n LEFT JOIN by_category p
  ON p.month = n.month - INTERVAL 1 YEAR AND p.warehouse_id = n.warehouse_id AND p.product_category = n.product_category
WHERE n.month >= DATE '2022-01-01'"""

INVENTORY_TURNOVER_SQL = "WITH " + HOLDINGS_CTE + """,
stock AS (
  SELECT warehouse_id, product_category, CAST(date_trunc('month', day) AS DATE) AS month,
         CAST(sum(quantity_on_hand) AS DOUBLE) / day(last_day(day)) AS avg_on_hand
  FROM levels JOIN days ON day >= snapshot_date AND day < until
  GROUP BY 1, 2, 3, last_day(day)
),
picked AS (
  SELECT m.warehouse_id, d.product_category, CAST(date_trunc('month', m.transaction_timestamp) AS DATE) AS month,
         CAST(sum(m.quantity) AS DECIMAL(38,2)) AS units_picked
  FROM merged m JOIN dim_product d ON d.product_id = m.product_id
  WHERE m.transaction_type = 'pick' AND m.quantity IS NOT NULL AND m.transaction_timestamp IS NOT NULL
    AND m.warehouse_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT coalesce(s.month, k.month) AS month, coalesce(s.warehouse_id, k.warehouse_id) AS warehouse_id,
       coalesce(s.product_category, k.product_category) AS product_category,
       CAST(coalesce(k.units_picked, 0) AS DECIMAL(38,2)) AS units_picked, s.avg_on_hand,
       CASE WHEN s.avg_on_hand > 0 THEN CAST(coalesce(k.units_picked, 0) AS DOUBLE) / s.avg_on_hand END AS turnover
FROM stock s FULL JOIN picked k
  ON s.warehouse_id = k.warehouse_id AND s.product_category = k.product_category AND s.month = k.month"""

RESTATE_MONTHLY_SUMMARY_SQL = "WITH " + SILVER_CTE + """,
versions AS (
  SELECT *, lead(ingestion_date) OVER (PARTITION BY transaction_id ORDER BY ingestion_date) AS replaced_on
  FROM silver WHERE transaction_id IS NOT NULL
),
counted AS (
  SELECT v.transaction_id, v.ingestion_date, v.replaced_on, CAST(date_trunc('month', v.transaction_timestamp) AS DATE) AS month,
         v.warehouse_id, p.product_category, v.quantity, v.quantity * v.unit_price AS value
  FROM versions v JOIN dim_product p ON p.product_id = v.product_id
  WHERE v.transaction_timestamp IS NOT NULL AND v.warehouse_id IS NOT NULL AND v.quantity IS NOT NULL AND v.unit_price IS NOT NULL
    AND length(v.sku) BETWEEN 1 AND 50 AND length(v.transaction_type) <= 20
),
signed AS (
  SELECT n.*, n.ingestion_date AS arrival_date, 1 AS sign, o.transaction_id IS NOT NULL AS known
  FROM counted n LEFT JOIN counted o ON o.transaction_id = n.transaction_id AND o.replaced_on = n.ingestion_date
  UNION ALL
  SELECT *, replaced_on, -1, true FROM counted WHERE replaced_on IS NOT NULL
),
sums AS (
  SELECT arrival_date, month, warehouse_id, product_category, CAST(sum(sign) AS BIGINT) AS transactions_change,
         CAST(sum(sign * quantity) AS DECIMAL(38,2)) AS quantity_change, CAST(sum(sign * value) AS DECIMAL(38,6)) AS value_change,
         CAST(coalesce(sum(sign * value) FILTER (WHERE known), 0) AS DECIMAL(38,6)) AS corrected_value
  FROM signed GROUP BY 1, 2, 3, 4
)
SELECT * FROM sums WHERE transactions_change <> 0 OR quantity_change <> 0 OR value_change <> 0 OR corrected_value <> 0"""

WAREHOUSE_CAPACITY_USE_SQL = "WITH " + POSITIONS_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
spans AS (
  SELECT warehouse_id, greatest(quantity_on_hand, 0) AS stock, snapshot_date AS since,
         lead(snapshot_date, 1, DATE '2025-01-01') OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date) AS until
  FROM positions WHERE snapshot_date < DATE '2025-01-01'),
first_months AS (SELECT warehouse_id, date_trunc('month', min(since)) AS first_month FROM spans GROUP BY 1),
levels AS (
  SELECT f.warehouse_id, d.day, coalesce(sum(s.stock), 0) AS stock
  FROM first_months f JOIN days d ON d.day >= f.first_month
  LEFT JOIN spans s ON s.warehouse_id = f.warehouse_id AND d.day >= s.since AND d.day < s.until
  GROUP BY 1, 2)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, l.warehouse_id, CAST(max(stock) AS DECIMAL(38,2)) AS peak_stock,
       arg_min(day, (-stock, day)) AS peak_date, CAST(arg_max(stock, day) AS DECIMAL(38,2)) AS closing_stock,
       CAST(w.capacity AS DECIMAL(18,2)) AS capacity, 100.0 * CAST(max(stock) AS DOUBLE) / nullif(CAST(w.capacity AS DOUBLE), 0) AS peak_use_pct
FROM levels l JOIN dim_warehouse w ON w.warehouse_id = l.warehouse_id
GROUP BY 1, 2, w.capacity"""
