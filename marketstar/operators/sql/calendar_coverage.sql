-- First and last calendar day, day count, and whether the calendar has no gaps.
WITH span AS (
    SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi
    FROM shop_orders
),
days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM span, LATERAL (SELECT UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
    WHERE lo IS NOT NULL
)
SELECT MIN(full_date) AS first_date, MAX(full_date) AS last_date, CAST(COUNT(*) AS BIGINT) AS total_days,
       COALESCE(COUNT(*) = date_diff('day', MIN(full_date), MAX(full_date)) + 1, COUNT(*) = 0) AS is_gap_free
FROM days
