-- Revenue and orders per customer zip prefix, at the median of the prefix's distinct points.
WITH fact AS (
    SELECT i.order_id, i.product_id, i.seller_id, i.price, i.shipping_limit_date, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
),
points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
),
places AS (
    SELECT prefix, median(CAST(lat AS DOUBLE)) AS latitude, median(CAST(lng AS DOUBLE)) AS longitude FROM points GROUP BY prefix
)
SELECT c.customer_zip_code_prefix AS zip_code_prefix, ANY_VALUE(g.latitude) AS latitude, ANY_VALUE(g.longitude) AS longitude,
       CAST(SUM(f.price) AS DECIMAL(20,2)) AS total_revenue, COUNT(DISTINCT f.order_id) AS total_orders
FROM fact f LEFT JOIN customers c USING (customer_id) LEFT JOIN places g ON g.prefix = c.customer_zip_code_prefix
GROUP BY c.customer_zip_code_prefix
