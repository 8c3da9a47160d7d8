-- Customers and revenue by month of first purchase and months since.
-- DuckDB, over views named after the landed tables.
WITH lines AS (
  SELECT o.customer_id, CAST(date_trunc('month', o.day) AS DATE) AS month, CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) AS line_total
  FROM order_items i
  JOIN (SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS day FROM order_headers) o ON i.order_id = o.order_id
  WHERE o.customer_id IN (SELECT customer_id FROM customers) AND i.product_id IN (SELECT product_id FROM products)
    AND CAST(o.day AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), firsts AS (
  SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(line_total), 0) AS DECIMAL(24,2)) AS revenue
FROM lines JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
