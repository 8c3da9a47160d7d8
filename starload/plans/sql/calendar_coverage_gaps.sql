-- Orders and order lines whose rounded order day is outside 2026 or null, per month.
-- DuckDB, over views named after the landed tables.
WITH stg_order_headers AS (
  SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS order_date, substr(status, 1, 20) AS status, extracted_at FROM order_headers
)
, outside AS (
  SELECT order_id, order_date FROM stg_order_headers
  WHERE order_date IS NULL OR CAST(order_date AS DATE) NOT BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), per_order AS (SELECT order_id, count(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       count(*) AS orders, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines
FROM outside o LEFT JOIN per_order p ON o.order_id = p.order_id GROUP BY ALL
