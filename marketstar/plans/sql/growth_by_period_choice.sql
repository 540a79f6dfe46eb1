-- Revenue and revenue a month before for every choice of year, quarter or month, and weekday.
WITH fact AS (
    SELECT i.order_id, i.product_id, i.seller_id, i.price, i.shipping_limit_date, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
days AS (
    SELECT CAST(UNNEST(generate_series(MIN(CAST(order_purchase_timestamp AS DATE)), MAX(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM shop_orders
),
parts AS (
    SELECT day, date_trunc('month', day) AS first_day, year(day) AS y, quarter(day) AS q, month(day) AS m, rpad(dayname(day), 9, ' ') AS w FROM days
),
chosen AS (
    SELECT DISTINCT day, first_day, CASE WHEN use_year THEN y END AS y, CASE WHEN part = 1 THEN q END AS q,
           CASE WHEN part = 2 THEN m END AS m, CASE WHEN use_day THEN w END AS w
    FROM parts, (VALUES (TRUE), (FALSE)) a(use_year), (VALUES (0), (1), (2)) b(part), (VALUES (TRUE), (FALSE)) c(use_day)
),
months AS (SELECT first_day, COUNT(*) AS size FROM parts GROUP BY first_day),
counted AS (
    SELECT c.*, COUNT(*) OVER (PARTITION BY y, q, m, w, first_day) = size AS is_whole FROM chosen c JOIN months USING (first_day)
),
before AS (
    SELECT DISTINCT y, q, m, w, CAST(day - INTERVAL 1 MONTH AS DATE) AS day FROM counted WHERE NOT is_whole
    UNION
    SELECT DISTINCT y, q, m, w, CAST(UNNEST(generate_series(first_day - INTERVAL 1 MONTH, first_day - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) FROM counted WHERE is_whole
),
choices AS (SELECT DISTINCT y, q, m, w FROM chosen),
sums AS (
    SELECT c.*,
           CASE WHEN COALESCE(c.y, c.q, c.m) IS NULL AND c.w IS NULL THEN (SELECT SUM(price) FROM fact)
                ELSE (SELECT SUM(f.price) FROM chosen d JOIN fact f ON f.full_date = d.day
                      WHERE d.y IS NOT DISTINCT FROM c.y AND d.q IS NOT DISTINCT FROM c.q AND d.m IS NOT DISTINCT FROM c.m AND d.w IS NOT DISTINCT FROM c.w) END AS now,
           (SELECT SUM(f.price) FROM before d JOIN fact f ON f.full_date = d.day
            WHERE d.y IS NOT DISTINCT FROM c.y AND d.q IS NOT DISTINCT FROM c.q AND d.m IS NOT DISTINCT FROM c.m AND d.w IS NOT DISTINCT FROM c.w) AS lm
    FROM choices c
)
SELECT CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(m AS INTEGER) AS month, w AS day_of_week,
       CAST(now AS DECIMAL(20,2)) AS total_revenue, CAST(lm AS DECIMAL(20,2)) AS revenue_lm,
       (COALESCE(CAST(now AS DOUBLE), 0) - CAST(lm AS DOUBLE)) / NULLIF(CAST(lm AS DOUBLE), 0) AS growth
FROM sums
