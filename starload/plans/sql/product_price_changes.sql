-- Each change of a product's list price from the products table (batch 0) through the later batches.
-- DuckDB, over views named after the landed tables.
WITH prices AS (
  SELECT product_id, 0 AS batch_no, unit_price FROM products WHERE product_id IS NOT NULL
  UNION ALL
  SELECT product_id, CAST(batch_no AS INTEGER), unit_price FROM product_updates WHERE product_id IS NOT NULL
), with_prev AS (
  SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY batch_no) AS old_price, lag(batch_no) OVER (PARTITION BY product_id ORDER BY batch_no) AS old_batch FROM prices
)
SELECT product_id, batch_no, old_price, unit_price AS new_price
FROM with_prev WHERE old_batch IS NOT NULL AND old_price IS DISTINCT FROM unit_price
