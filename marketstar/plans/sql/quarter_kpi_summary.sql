-- The four cards for 2022 Q4, growth against September to November.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
, totals AS (
    SELECT SUM(CASE WHEN full_date >= DATE '2022-10-01' AND full_date < DATE '2023-01-01' THEN price END) AS rev,
           NULLIF(COUNT(DISTINCT CASE WHEN full_date >= DATE '2022-10-01' AND full_date < DATE '2023-01-01' THEN order_id END), 0) AS orders,
           SUM(CASE WHEN full_date >= DATE '2022-09-01' AND full_date < DATE '2022-12-01' THEN price END) AS lm
    FROM fact
)
SELECT CAST(rev AS DECIMAL(20,2)) AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
       CAST(rev AS DOUBLE) / NULLIF(orders, 0) AS aov,
       (CAST(COALESCE(rev, 0) AS DOUBLE) - CAST(lm AS DOUBLE)) / NULLIF(CAST(lm AS DOUBLE), 0) AS growth
FROM totals
