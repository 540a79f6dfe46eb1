-- Per calendar month: revenue, orders, order value, last month's revenue and growth.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
calendar AS (
    SELECT CAST(date_trunc('month', CAST(d AS DATE)) AS DATE) AS m
    FROM (SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi
          FROM shop_orders) span,
         LATERAL (SELECT UNNEST(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS d)
    WHERE lo IS NOT NULL
),
monthly AS (
    SELECT CAST(date_trunc('month', full_date) AS DATE) AS m, SUM(price) AS rev, COUNT(DISTINCT order_id) AS orders
    FROM fact WHERE full_date IS NOT NULL GROUP BY 1
)
SELECT CAST(year(c.m) AS INTEGER) AS year, CAST(month(c.m) AS INTEGER) AS month,
       CAST(cur.rev AS DECIMAL(20,2)) AS total_revenue, CAST(cur.orders AS BIGINT) AS total_orders,
       CAST(cur.rev AS DOUBLE) / NULLIF(cur.orders, 0) AS aov,
       CAST(lm.rev AS DECIMAL(20,2)) AS revenue_lm,
       (CAST(COALESCE(cur.rev, 0) AS DOUBLE) - CAST(lm.rev AS DOUBLE)) / NULLIF(CAST(lm.rev AS DOUBLE), 0) AS growth
FROM calendar c
LEFT JOIN monthly cur ON cur.m = c.m
LEFT JOIN monthly lm ON lm.m = CAST(c.m - INTERVAL 1 MONTH AS DATE)
WHERE cur.m IS NOT NULL OR lm.m IS NOT NULL
