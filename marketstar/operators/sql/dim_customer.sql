-- Customers with delivered revenue and the Top 20% / Others segment at the exact 0.8 quantile.
WITH revenue AS (
    SELECT o.customer_id, SUM(i.price) AS total_revenue
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.customer_id
),
threshold AS (SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.8) AS cut FROM revenue)
SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       CAST(COALESCE(r.total_revenue, 0) AS DECIMAL(20,2)) AS customer_total_revenue,
       CASE WHEN CAST(COALESCE(r.total_revenue, 0) AS DOUBLE) >= (SELECT cut FROM threshold) THEN 'Top 20%' ELSE 'Others' END
           AS customer_segment
FROM customers c LEFT JOIN revenue r ON r.customer_id = c.customer_id
