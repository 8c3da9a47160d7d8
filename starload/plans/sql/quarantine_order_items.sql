-- Every order line with the first constraint it breaks; lines breaking none are accepted.
-- DuckDB, over views named after the landed tables.
WITH repeated AS (SELECT order_item_id FROM order_items GROUP BY order_item_id HAVING count(*) > 1),
classified AS (
  SELECT i.order_item_id,
    CASE WHEN i.order_id IS NULL OR i.product_id IS NULL THEN 'null_key'
         WHEN NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id) THEN 'orphan_order'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'orphan_product'
         WHEN i.quantity <= 0 THEN 'bad_quantity'
         WHEN i.order_item_id IN (SELECT order_item_id FROM repeated) THEN 'repeated_id' END AS reason
  FROM order_items i
)
SELECT order_item_id, reason IS NOT NULL AS quarantined, reason FROM classified
