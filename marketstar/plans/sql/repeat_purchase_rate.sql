-- Share of buying persons with more than one delivered order.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
, per_person AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT f.order_id) AS n
    FROM fact f JOIN customers c ON c.customer_id = f.customer_id
    WHERE c.customer_unique_id IS NOT NULL GROUP BY c.customer_unique_id
)
SELECT CAST(COUNT(*) AS BIGINT) AS buyers, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / NULLIF(COUNT(*), 0) AS repeat_rate
FROM per_person
