-- Revenue, orders and order value per year-quarter node, year and grand total.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
, dated AS (SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter, order_id, price FROM fact),
nodes AS (
    SELECT year, quarter, 'quarter' AS level, SUM(price) AS rev, COUNT(DISTINCT order_id) AS orders FROM dated GROUP BY year, quarter
    UNION ALL
    SELECT year, NULL, 'year', SUM(price), COUNT(DISTINCT order_id) FROM dated GROUP BY year
    UNION ALL
    SELECT NULL, NULL, 'total', SUM(price), COUNT(DISTINCT order_id) FROM dated
)
SELECT CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, level, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(orders AS BIGINT) AS total_orders, CAST(rev AS DOUBLE) / NULLIF(orders, 0) AS aov
FROM nodes
