-- Seller dimension: id, city and state as stored.
SELECT seller_id, seller_city, seller_state FROM sellers
