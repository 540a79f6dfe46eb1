-- Every customer with delivered revenue, 0 for non-buyers.
WITH revenue AS (
    SELECT o.customer_id, SUM(i.price) AS total_revenue
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.customer_id
)
SELECT c.customer_id, CAST(COALESCE(r.total_revenue, 0) AS DECIMAL(20,2)) AS customer_total_revenue
FROM customers c LEFT JOIN revenue r ON r.customer_id = c.customer_id
