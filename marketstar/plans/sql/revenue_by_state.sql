-- Revenue per customer state, largest first, ties by name with NULL last.
WITH fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, p.payment_type AS primary_payment_type
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = i.order_id AND p.payment_sequential = 1
)
, by_state AS (
    SELECT cu.customer_state, SUM(f.price) AS rev
    FROM fact f LEFT JOIN customers cu ON cu.customer_id = f.customer_id GROUP BY cu.customer_state
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, customer_state ASC NULLS LAST) AS INTEGER) AS position,
       customer_state, CAST(rev AS DECIMAL(20,2)) AS total_revenue
FROM by_state
