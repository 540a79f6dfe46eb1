-- Revenue, distinct orders and average order value per customer state.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
SELECT cu.customer_state, CAST(SUM(price) AS DECIMAL(20,2)) AS total_revenue, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(DISTINCT f.order_id), 0) AS aov
FROM fact f LEFT JOIN customers cu ON cu.customer_id = f.customer_id
GROUP BY cu.customer_state
