-- Per delivered order: dates, signed whole-day delay truncated toward zero, late flag.
SELECT order_id,
       order_purchase_timestamp AS purchase_date,
       order_delivered_customer_date AS delivered_date,
       order_estimated_delivery_date AS estimated_date,
       CAST(date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS INTEGER) AS delay_days,
       COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS is_late
FROM shop_orders
WHERE order_status = 'delivered'
