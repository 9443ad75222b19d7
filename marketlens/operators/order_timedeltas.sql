-- Wait, promised wait and floored lateness in fractional days of delivered orders.
SELECT order_id,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS wait_time,
       (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS expected_wait_time,
       CASE WHEN order_delivered_customer_date < order_estimated_delivery_date THEN 0.0
            ELSE (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0
       END AS delay_vs_expected,
       order_status
FROM shop_orders WHERE order_status = 'delivered'
