"""Domain stream jobs' results in plain SQL over the stored tables."""

from shelfstack.plans.cdc_sql import DECODED_CTE, WINNER_ORDER
from shelfstack.plans.warehouse_sql import POSITIONS_CTE, TYPED_ROWS_CTE

FULFILLMENT_STATUS_CTE = """
once AS (SELECT DISTINCT ON (event_id) * FROM order_fulfillment),
per_order AS (
  SELECT order_id, min(warehouse_id) AS warehouse_id,
         max(CASE lower(trim(stage)) WHEN 'pick' THEN 1 WHEN 'pack' THEN 2 WHEN 'ship' THEN 3 WHEN 'deliver' THEN 4 END) AS r,
         min(ts) FILTER (WHERE lower(trim(stage)) = 'pick') AS pick_at,
         min(ts) FILTER (WHERE lower(trim(stage)) = 'pack') AS pack_at,
         min(ts) FILTER (WHERE lower(trim(stage)) = 'ship') AS ship_at,
         min(ts) FILTER (WHERE lower(trim(stage)) = 'deliver') AS deliver_at
  FROM once GROUP BY order_id),
status AS (
  SELECT order_id, warehouse_id, ['pick', 'pack', 'ship', 'deliver'][r] AS furthest_stage,
         pick_at, pack_at, ship_at, deliver_at,
         (epoch_us(pack_at) - epoch_us(pick_at)) / 60000000.0 AS pick_to_pack_min,
         (epoch_us(ship_at) - epoch_us(pack_at)) / 60000000.0 AS pack_to_ship_min,
         (epoch_us(deliver_at) - epoch_us(ship_at)) / 60000000.0 AS ship_to_deliver_min
  FROM per_order)"""

FULFILLMENT_STATUS_SQL = "WITH " + FULFILLMENT_STATUS_CTE + " SELECT * FROM status"

FULFILLMENT_BY_WAREHOUSE_MONTH_SQL = "WITH " + FULFILLMENT_STATUS_CTE + """
SELECT s.warehouse_id, CAST(date_trunc('month', timezone('UTC', s.pick_at)) AS DATE) AS month, w.region,
       count(*) AS orders, count(s.deliver_at) AS delivered,
       avg((epoch_us(s.deliver_at) - epoch_us(s.pick_at)) / 3600000000.0) AS avg_pick_to_deliver_hours
FROM status s LEFT JOIN dim_warehouse w ON w.warehouse_id = s.warehouse_id
WHERE s.pick_at IS NOT NULL
GROUP BY 1, 2, 3"""

MATCH_CTE = """
once AS (SELECT DISTINCT ON (event_id) * FROM supplier_deliveries),
pairs AS (
  SELECT s.delivery_id, s.supplier_id, s.warehouse_id, s.ts AS shipped_at, r.ts AS received_at,
         s.quantity AS shipped_qty, r.quantity AS received_qty
  FROM once s JOIN once r ON s.delivery_id = r.delivery_id
  WHERE lower(trim(s.kind)) = 'shipment' AND lower(trim(r.kind)) = 'receipt'
    AND r.ts >= s.ts AND r.ts <= s.ts + INTERVAL 90 DAY),
matches AS (
  SELECT delivery_id, supplier_id, warehouse_id, shipped_at, received_at,
         (epoch_us(received_at) - epoch_us(shipped_at)) / 3600000000.0 AS transit_hours,
         shipped_qty, received_qty
  FROM pairs
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY shipped_at, received_at) = 1)"""

MATCH_DELIVERIES_SQL = "WITH " + MATCH_CTE + " SELECT * FROM matches"

SUPPLIER_TRANSIT_STATS_SQL = "WITH " + MATCH_CTE + """
SELECT m.supplier_id, s.supplier_name, s.country, s.rating, count(*) AS deliveries,
       avg(m.transit_hours) AS avg_transit_hours, max(m.transit_hours) AS max_transit_hours,
       count(*) FILTER (WHERE m.received_qty < m.shipped_qty) AS short_receipts
FROM matches m LEFT JOIN dim_supplier s ON s.supplier_id = m.supplier_id
GROUP BY 1, 2, 3, 4"""

LATEST_VERSIONS_CTE = TYPED_ROWS_CTE + """,
latest AS (
  SELECT * FROM flagged
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC NULLS LAST,
    source_file DESC NULLS LAST, transaction_id DESC NULLS LAST, transaction_timestamp DESC NULLS LAST,
    warehouse_id DESC NULLS LAST, product_id DESC NULLS LAST, sku DESC NULLS LAST,
    transaction_type DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    currency DESC NULLS LAST, source_system DESC NULLS LAST, batch_id DESC NULLS LAST) = 1)"""

NET_MOVEMENTS_SQL = "WITH " + LATEST_VERSIONS_CTE + """
SELECT warehouse_id, product_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'receipt'), 0) AS DECIMAL(38,2)) AS received,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'pick'), 0) AS DECIMAL(38,2)) AS picked,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'adjustment'), 0) AS DECIMAL(38,2)) AS adjusted,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'receipt'), 0)
          - coalesce(sum(quantity) FILTER (WHERE transaction_type = 'pick'), 0)
          + coalesce(sum(quantity) FILTER (WHERE transaction_type = 'adjustment'), 0) AS DECIMAL(38,2)) AS net
FROM latest
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  AND transaction_type IN ('receipt', 'pick', 'adjustment')
GROUP BY 1, 2"""

MOVEMENT_DASHBOARD_SQL = "WITH " + LATEST_VERSIONS_CTE.replace("FROM landing_txn l", "FROM landing_txn l WHERE l.source_system IN ('wms', 'erp')") + """,
daily AS (
  SELECT CAST(transaction_timestamp AS DATE) AS movement_date, warehouse_id, count(*) AS movements,
         CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'receipt'), 0) AS DECIMAL(38,2)) AS received,
         CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'pick'), 0) AS DECIMAL(38,2)) AS picked,
         CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'adjustment'), 0) AS DECIMAL(38,2)) AS adjusted
  FROM latest
  WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND transaction_type IN ('receipt', 'pick', 'adjustment') AND transaction_timestamp >= DATE '2025-01-01' - 30
  GROUP BY 1, 2)
SELECT movement_date, d.warehouse_id, w.region, movements, received, picked, adjusted,
       CAST(received - picked + adjusted AS DECIMAL(38,2)) AS net
FROM daily d LEFT JOIN dim_warehouse w ON w.warehouse_id = d.warehouse_id"""

OVERDUE_DELIVERIES_SQL = "WITH " + MATCH_CTE + """,
usual AS (SELECT supplier_id, avg(transit_hours) / 24 AS usual_days FROM matches WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1),
past AS (SELECT * FROM once WHERE ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
waiting AS (
  SELECT *, (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(ts)) / 86400000000.0 AS waiting_days FROM past
  WHERE lower(trim(kind)) = 'shipment' AND delivery_id NOT IN (SELECT delivery_id FROM past WHERE lower(trim(kind)) = 'receipt')
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY ts, event_id) = 1)
SELECT delivery_id, w.supplier_id, s.supplier_name, warehouse_id, ts AS shipped_at, quantity AS shipped_qty, waiting_days, usual_days,
       waiting_days > usual_days AS is_overdue
FROM waiting w LEFT JOIN usual u ON u.supplier_id = w.supplier_id LEFT JOIN dim_supplier s ON s.supplier_id = w.supplier_id"""

LIVE_STOCK_CTE = DECODED_CTE + """,
live AS (
  SELECT s.wh AS warehouse_id, p.product_id, p.supplier_id, s.qty AS live_qty FROM (
    SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY wh, sku ORDER BY """ + WINNER_ORDER + """) = 1) s
  JOIN dim_product p ON lower(p.sku) = s.sku WHERE s.op <> 'DELETE')"""

RECONCILE_LIVE_STOCK_SQL = "WITH " + LIVE_STOCK_CTE + "," + POSITIONS_CTE + """,
book AS (
  SELECT warehouse_id, product_id, arg_max(quantity_on_hand, snapshot_date) AS book_qty,
         arg_max(unit_cost, snapshot_date) FILTER (WHERE unit_cost IS NOT NULL) AS unit_cost
  FROM positions GROUP BY 1, 2),
both_sides AS (
  SELECT warehouse_id, product_id, live_qty, book_qty, coalesce(live_qty, 0) - coalesce(book_qty, 0) AS difference, unit_cost
  FROM live FULL JOIN book USING (warehouse_id, product_id))
SELECT warehouse_id, product_id, live_qty, CAST(book_qty AS DECIMAL(18,2)) AS book_qty, CAST(difference AS DECIMAL(38,2)) AS difference, unit_cost,
       CAST(CAST(difference AS DECIMAL(18,2)) * CAST(unit_cost AS DECIMAL(18,4)) AS DECIMAL(38,6)) AS difference_value
FROM both_sides WHERE difference <> 0"""

STOCKOUT_BEFORE_DELIVERY_SQL = "WITH " + LIVE_STOCK_CTE + "," + POSITIONS_CTE + "," + MATCH_CTE + """,
sales AS (
  SELECT warehouse_id, product_id, CAST(sum(quantity) AS DOUBLE) / 7 AS daily_sales FROM merged
  WHERE transaction_type = 'pick' AND CAST(transaction_timestamp AS DATE) BETWEEN DATE '2024-12-25' AND DATE '2024-12-31'
  GROUP BY 1, 2),
usual AS (SELECT supplier_id, avg(transit_hours) / 24 AS lead_days FROM matches GROUP BY 1)
SELECT l.warehouse_id, l.product_id, l.supplier_id, live_qty AS on_hand, daily_sales, live_qty / daily_sales AS days_left, lead_days,
       live_qty / daily_sales < lead_days AS runs_out_first
FROM live l JOIN sales s ON s.warehouse_id = l.warehouse_id AND s.product_id = l.product_id
LEFT JOIN usual u ON u.supplier_id = l.supplier_id
WHERE daily_sales > 0"""
