-- Distinct line numbers of each order.
SELECT order_id, count(DISTINCT order_item_id) AS number_of_items
FROM order_items GROUP BY order_id
