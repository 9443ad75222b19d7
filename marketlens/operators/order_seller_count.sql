-- Distinct sellers of each order.
SELECT order_id, count(DISTINCT seller_id) AS number_of_sellers
FROM order_items GROUP BY order_id
