-- The last sent version of each order line; nulls count as lowest.
-- DuckDB, over views named after the landed tables.
SELECT order_item_id, order_id, product_id, quantity, unit_price, extracted_at
FROM order_items
QUALIFY row_number() OVER (
  PARTITION BY order_item_id
  ORDER BY extracted_at DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST
) = 1
