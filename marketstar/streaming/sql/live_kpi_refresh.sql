-- The four executive figures over delivered order lines (no payment pairing), growth against the shifted calendar.
WITH lines AS (
    SELECT i.order_id, i.price, CAST(o.order_purchase_timestamp AS DATE) AS full_date
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
),
cutoff AS (SELECT CAST(date_trunc('month', MAX(CAST(order_purchase_timestamp AS DATE))) AS DATE) AS m FROM shop_orders),
totals AS (
    SELECT SUM(price) AS rev, COUNT(DISTINCT order_id) AS orders,
           SUM(CASE WHEN full_date < (SELECT m FROM cutoff) THEN price END) AS lm
    FROM lines
)
SELECT CAST(rev AS DECIMAL(20,2)) AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
       CAST(rev AS DOUBLE) / NULLIF(orders, 0) AS aov,
       (CAST(rev AS DOUBLE) - CAST(lm AS DOUBLE)) / NULLIF(CAST(lm AS DOUBLE), 0) AS growth
FROM totals
