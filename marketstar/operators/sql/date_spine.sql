-- Every day from the first to the last purchase date.
WITH span AS (
    SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi
    FROM shop_orders
)
SELECT CAST(d AS DATE) AS full_date
FROM span, LATERAL (SELECT UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
WHERE lo IS NOT NULL
