-- Product sales over distinct lines, revenue as the sum of prices.
WITH l AS (
    SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items
), s AS (
    SELECT product_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items_sold,
           avg(price) AS mean_price, sum(price) AS total_revenue
    FROM l GROUP BY product_id
)
SELECT p.product_id, coalesce(s.n_orders, 0) AS n_orders, coalesce(s.n_items_sold, 0) AS n_items_sold,
       s.mean_price, s.total_revenue
FROM products p LEFT JOIN s USING (product_id)
