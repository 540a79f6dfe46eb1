-- Lines of delivered orders with the order's customer and purchase date.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS full_date
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
