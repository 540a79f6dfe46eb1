-- Delivered orders that arrived after the estimated time, with customer and delay.
SELECT o.order_id, o.customer_id, c.customer_state, o.order_purchase_timestamp AS purchase_date,
       o.order_delivered_customer_date AS delivered_date, o.order_estimated_delivery_date AS estimated_date,
       CAST(date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS INTEGER) AS delay_days
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date
