-- The calendar for the whole years that the rounded order dates span.
-- DuckDB, over views named after the landed tables.
WITH span AS (
  SELECT min(year(date_trunc('second', order_date + INTERVAL 500 MILLISECOND))) AS lo,
         max(year(date_trunc('second', order_date + INTERVAL 500 MILLISECOND))) AS hi
  FROM order_headers
), days AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM span, generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY) g(d)
  WHERE lo IS NOT NULL
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_sk, full_date,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS TINYINT) AS quarter,
       CAST(month(full_date) AS TINYINT) AS month, monthname(full_date) AS month_name,
       CAST(day(full_date) AS TINYINT) AS day, CAST(isodow(full_date) AS TINYINT) AS day_of_week
FROM days
