-- Exact 0.8 quantile (linear interpolation) of delivered revenue per buying customer id.
WITH revenue AS (
    SELECT o.customer_id, SUM(i.price) AS total_revenue
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.customer_id
)
SELECT CAST(quantile_cont(CAST(total_revenue AS DOUBLE), 0.8) AS DOUBLE) AS revenue_threshold FROM revenue
