-- Row count of each raw table.
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'sellers', CAST(COUNT(*) AS BIGINT) FROM sellers
UNION ALL SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'category_translation', CAST(COUNT(*) AS BIGINT) FROM category_translation
UNION ALL SELECT 'geolocation', CAST(COUNT(*) AS BIGINT) FROM geolocation
UNION ALL SELECT 'shop_orders', CAST(COUNT(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_items', CAST(COUNT(*) AS BIGINT) FROM order_items
UNION ALL SELECT 'order_payments', CAST(COUNT(*) AS BIGINT) FROM order_payments
UNION ALL SELECT 'order_reviews', CAST(COUNT(*) AS BIGINT) FROM order_reviews
