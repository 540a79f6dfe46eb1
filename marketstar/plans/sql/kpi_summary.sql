-- Revenue, orders, order value and growth against the calendar moved back a month.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
, cutoff AS (SELECT CAST(date_trunc('month', MAX(CAST(order_purchase_timestamp AS DATE))) AS DATE) AS m FROM shop_orders),
totals AS (
    SELECT SUM(price) AS rev, NULLIF(COUNT(DISTINCT order_id), 0) AS orders,
           SUM(CASE WHEN full_date < (SELECT m FROM cutoff) THEN price END) AS lm
    FROM fact
)
SELECT CAST(rev AS DECIMAL(20,2)) AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
       CAST(rev AS DOUBLE) / NULLIF(orders, 0) AS aov,
       (CAST(rev AS DOUBLE) - CAST(lm AS DOUBLE)) / NULLIF(CAST(lm AS DOUBLE), 0) AS growth
FROM totals
