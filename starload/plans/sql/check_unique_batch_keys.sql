-- Business keys repeated (or null) within one extract batch.
-- DuckDB, over views named after the landed tables.
SELECT 'customer_updates' AS table_name, CAST(batch_no AS INTEGER) AS batch_no, CAST(customer_id AS BIGINT) AS key_value, count(*) AS occurrences FROM customer_updates GROUP BY batch_no, customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'product_updates' AS table_name, CAST(batch_no AS INTEGER) AS batch_no, CAST(product_id AS BIGINT) AS key_value, count(*) AS occurrences FROM product_updates GROUP BY batch_no, product_id HAVING count(*) > 1 OR product_id IS NULL
