-- Child rows whose non-null reference has no parent row, per declared reference.
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name,
       CAST(COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS BIGINT) AS orphan_rows
FROM shop_orders c
UNION ALL
SELECT 'order_items', 'order_id',
       CAST(COUNT(*) FILTER (WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT)
FROM order_items c
UNION ALL
SELECT 'order_items', 'product_id',
       CAST(COUNT(*) FILTER (WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS BIGINT)
FROM order_items c
UNION ALL
SELECT 'order_items', 'seller_id',
       CAST(COUNT(*) FILTER (WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS BIGINT)
FROM order_items c
UNION ALL
SELECT 'order_payments', 'order_id',
       CAST(COUNT(*) FILTER (WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT)
FROM order_payments c
UNION ALL
SELECT 'order_reviews', 'order_id',
       CAST(COUNT(*) FILTER (WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT)
FROM order_reviews c
