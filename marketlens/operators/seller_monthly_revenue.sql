-- Revenue and orders per seller and purchase month with the running revenue.
WITH m AS (
    SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
           coalesce(sum(i.price), 0.0) AS revenue, count(DISTINCT i.order_id) AS orders
    FROM order_items i JOIN shop_orders o USING (order_id) GROUP BY 1, 2
)
SELECT seller_id, purchase_month, revenue, orders,
       sum(revenue) OVER (PARTITION BY seller_id ORDER BY purchase_month) AS cumulative_revenue
FROM m
