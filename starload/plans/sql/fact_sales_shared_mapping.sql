-- The fact over stand-ins mapped from part, customer, orders and lineitem, 1995-2001 calendar.
-- DuckDB, over views named after the landed tables.
WITH items AS (
  SELECT l_orderkey * 100 + row_number() OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice) AS order_item_id,
         l_orderkey AS order_id, l_partkey AS product_id, CAST(l_quantity AS INTEGER) AS quantity, CAST(l_extendedprice AS DECIMAL(12,2)) AS unit_price
  FROM lineitem
), dc AS (SELECT c_custkey AS customer_id, CAST(row_number() OVER (ORDER BY c_custkey) AS INTEGER) AS customer_sk FROM customer),
dp AS (SELECT p_partkey AS product_id, CAST(row_number() OVER (ORDER BY p_partkey) AS INTEGER) AS product_sk FROM part),
lines AS (
  SELECT i.order_item_id, CAST(strftime(o.o_orderdate, '%Y%m%d') AS INTEGER) AS date_sk, dc.customer_sk, dp.product_sk, i.order_id,
         i.quantity, i.unit_price, CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) AS line_total
  FROM items i JOIN orders o ON i.order_id = o.o_orderkey
  JOIN dc ON o.o_custkey = dc.customer_id JOIN dp ON i.product_id = dp.product_id
  WHERE CAST(o.o_orderdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '2001-12-31'
)
SELECT CAST(row_number() OVER (ORDER BY order_item_id, quantity, unit_price, date_sk, customer_sk, product_sk, order_id, line_total) AS BIGINT) AS sale_sk,
       date_sk, customer_sk, product_sk, order_id, quantity, unit_price, line_total
FROM lines
