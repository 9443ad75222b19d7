-- Summed price and freight of each order's stored lines.
SELECT order_id, coalesce(sum(price), 0.0) AS revenue, coalesce(sum(freight_value), 0.0) AS freight_value
FROM order_items GROUP BY order_id
