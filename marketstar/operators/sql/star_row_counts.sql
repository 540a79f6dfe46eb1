-- Row count of each star table.
WITH span AS (
    SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo, MAX(CAST(order_purchase_timestamp AS DATE)) AS hi
    FROM shop_orders
),
fact AS (
    SELECT i.order_id FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
SELECT 'dim_date' AS view_name, CAST(COALESCE((SELECT date_diff('day', lo, hi) + 1 FROM span), 0) AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customer', CAST(COUNT(*) AS BIGINT) FROM customers
UNION ALL SELECT 'dim_product', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'dim_seller', CAST(COUNT(*) AS BIGINT) FROM sellers
UNION ALL SELECT 'dim_delivery', CAST(COUNT(*) AS BIGINT) FROM shop_orders WHERE order_status = 'delivered'
UNION ALL SELECT 'fact_order_items', CAST(COUNT(*) AS BIGINT) FROM fact
