-- The ten partners with the highest share of common orders, per product.
-- DuckDB, over views named after the landed tables.
WITH baskets AS (
  SELECT DISTINCT i.order_id, i.product_id
  FROM order_items i JOIN order_headers o USING (order_id) JOIN customers USING (customer_id) JOIN products USING (product_id)
  WHERE CAST(date_trunc('second', o.order_date + INTERVAL 500 MILLISECOND) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), orders AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
), scored AS (
  SELECT p.*, orders_together / (a.n + b.n - orders_together) AS score
  FROM pairs p JOIN orders a USING (product_id) JOIN orders b ON b.product_id = partner_id
)
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS rank, partner_id, orders_together, score
FROM scored WINDOW best AS (PARTITION BY product_id ORDER BY score DESC, partner_id)
QUALIFY row_number() OVER best <= 10
