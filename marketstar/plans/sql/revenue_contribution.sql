-- Share of each year's revenue from each customer segment.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
buyer AS (
    SELECT o.customer_id, SUM(i.price) AS total_revenue
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered' GROUP BY o.customer_id
),
segment_of AS (
    SELECT c.customer_id, c.customer_state,
           CASE WHEN CAST(COALESCE(b.total_revenue, 0) AS DOUBLE)
                     >= (SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.8) FROM buyer)
                THEN 'Top 20%' ELSE 'Others' END AS customer_segment
    FROM customers c LEFT JOIN buyer b ON b.customer_id = c.customer_id
)
, grouped AS (
    SELECT CAST(year(f.full_date) AS INTEGER) AS year, s.customer_segment, SUM(f.price) AS rev
    FROM fact f LEFT JOIN segment_of s ON s.customer_id = f.customer_id GROUP BY ALL
)
SELECT year, customer_segment, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(rev AS DOUBLE) / NULLIF(CAST(SUM(rev) OVER (PARTITION BY year) AS DOUBLE), 0) AS contribution
FROM grouped
