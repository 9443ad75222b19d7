-- First and last purchase among each seller's lines; months of 30 days, half-even rounded.
WITH d AS (
    SELECT i.seller_id, min(o.order_purchase_timestamp) AS first_order,
           max(o.order_purchase_timestamp) AS last_order
    FROM order_items i JOIN shop_orders o USING (order_id) GROUP BY i.seller_id
)
SELECT seller_id, first_order, last_order,
       round_even((epoch_us(last_order) - epoch_us(first_order)) / 86400000000.0 / 30.0 + 1.0, 0) AS months_active
FROM d
