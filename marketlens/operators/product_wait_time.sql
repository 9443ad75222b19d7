-- Mean wait of the delivered orders holding each product, once per (order, product).
WITH w AS (
    SELECT order_id,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS wait_time
    FROM shop_orders WHERE order_status = 'delivered'
), pairs AS (
    SELECT DISTINCT order_id, product_id FROM order_items
)
SELECT product_id, avg(wait_time) AS wait_time FROM pairs JOIN w USING (order_id) GROUP BY product_id
