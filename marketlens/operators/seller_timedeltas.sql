-- Line-weighted mean durations per seller over delivered orders; delay signed.
WITH r AS (
    SELECT i.seller_id,
           (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS wait_time,
           (epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS expected_wait_time,
           (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0 AS delay_vs_expected,
           (epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS seller_to_carrier,
           (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0 AS carrier_to_customer
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'delivered'
)
SELECT seller_id, avg(wait_time) AS wait_time, avg(expected_wait_time) AS expected_wait_time,
       avg(delay_vs_expected) AS delay_vs_expected, avg(seller_to_carrier) AS seller_to_carrier,
       avg(carrier_to_customer) AS carrier_to_customer
FROM r GROUP BY seller_id
