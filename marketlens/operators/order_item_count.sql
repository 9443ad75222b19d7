-- Sum of the line numbers of each order's stored lines.
SELECT order_id, CAST(sum(order_item_id) AS BIGINT) AS number_of_items
FROM order_items GROUP BY order_id
