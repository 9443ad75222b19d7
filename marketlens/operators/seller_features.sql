-- City and state of every seller as stored.
SELECT seller_id, seller_city, seller_state FROM sellers
