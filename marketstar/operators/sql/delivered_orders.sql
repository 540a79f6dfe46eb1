-- Orders whose status is exactly 'delivered'.
SELECT * FROM shop_orders WHERE order_status = 'delivered'
