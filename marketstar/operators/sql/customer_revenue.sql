-- Delivered revenue per customer id with delivered lines (unknown and NULL ids included).
SELECT o.customer_id, CAST(SUM(i.price) AS DECIMAL(20,2)) AS total_revenue
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY o.customer_id
