-- Seller quantities with each (order_id, order_item_id) line counted once.
WITH l AS (
    SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items
), q AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count,
           count(*) AS total_items_sold, coalesce(sum(price), 0.0) AS revenue
    FROM l GROUP BY seller_id
)
SELECT seller_id, order_count, total_items_sold, revenue,
       total_items_sold / order_count AS items_per_order, revenue / order_count AS revenue_per_order
FROM q
