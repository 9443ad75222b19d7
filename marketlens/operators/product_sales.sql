-- Orders, stored lines, mean price and orders x mean price of every product.
WITH s AS (
    SELECT product_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items_sold,
           avg(price) AS mean_price
    FROM order_items GROUP BY product_id
)
SELECT p.product_id, coalesce(s.n_orders, 0) AS n_orders, coalesce(s.n_items_sold, 0) AS n_items_sold,
       s.mean_price, s.n_orders * s.mean_price AS total_revenue
FROM products p LEFT JOIN s USING (product_id)
