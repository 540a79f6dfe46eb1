-- Calendar over the purchase span with parts and 9-character English names.
WITH span AS (
    SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi
    FROM shop_orders
),
days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM span, LATERAL (SELECT UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
    WHERE lo IS NOT NULL
)
SELECT full_date,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month,
       rpad(strftime(full_date, '%B'), 9, ' ') AS month_name,
       rpad(strftime(full_date, '%A'), 9, ' ') AS day_of_week
FROM days
