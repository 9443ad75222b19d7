-- Pairs of products that share orders, and how much more often than by chance.
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_items
), n AS (
    SELECT product_id, count(*) AS orders FROM b GROUP BY 1
), pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, z.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.orders::DOUBLE * z.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n z ON z.product_id = product_b
