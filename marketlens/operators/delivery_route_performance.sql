-- Lines, orders, mean wait and late share of delivered lines per (seller state, customer state).
SELECT s.seller_state, c.customer_state, count(*) AS item_rows, count(DISTINCT i.order_id) AS orders,
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS mean_wait_time,
       avg(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1.0 ELSE 0.0 END) AS late_share
FROM order_items i JOIN shop_orders o USING (order_id)
JOIN sellers s ON s.seller_id = i.seller_id
JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
