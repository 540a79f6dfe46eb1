-- Calendar months only partly covered by the purchase span.
WITH span AS (
    SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi FROM shop_orders
),
days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM span, LATERAL (SELECT UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
    WHERE lo IS NOT NULL
)
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS days_covered,
       CAST(day(last_day(MIN(full_date))) AS INTEGER) AS days_in_month,
       COUNT(*) = day(last_day(MIN(full_date))) AS is_complete
FROM days GROUP BY 1, 2
