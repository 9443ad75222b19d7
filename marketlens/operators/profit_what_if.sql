-- Kept sellers, their revenue and the change from keeping all, per one-star share cutoff.
WITH st AS (
WITH act AS (
WITH d AS (
    SELECT i.seller_id, min(o.order_purchase_timestamp) AS first_order,
           max(o.order_purchase_timestamp) AS last_order
    FROM order_items i JOIN shop_orders o USING (order_id) GROUP BY i.seller_id
)
SELECT seller_id, first_order, last_order,
       round_even((epoch_us(last_order) - epoch_us(first_order)) / 86400000000.0 / 30.0 + 1.0, 0) AS months_active
FROM d
), qty AS (
WITH q AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count,
           CAST(sum(order_item_id) AS BIGINT) AS total_items_sold,
           coalesce(sum(price), 0.0) AS revenue
    FROM order_items GROUP BY seller_id
)
SELECT seller_id, order_count, total_items_sold, revenue,
       total_items_sold / order_count AS items_per_order, revenue / order_count AS revenue_per_order
FROM q
), rev AS (
WITH r AS (
    SELECT DISTINCT i.*, v.*
    FROM order_items i LEFT JOIN order_reviews v ON v.order_id = i.order_id
), a AS (
    SELECT seller_id,
           count(*) FILTER (WHERE review_score = 1) AS one_star,
           count(*) FILTER (WHERE review_score = 5) AS five_star,
           avg(review_score) AS review_score,
           count(*) AS review_row_count
    FROM r GROUP BY seller_id
)
SELECT seller_id, one_star, five_star, review_score, review_row_count,
       one_star / review_row_count AS share_of_one_stars,
       five_star / review_row_count AS share_of_five_stars
FROM a
), dur AS (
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
)
SELECT act.seller_id, act.first_order, act.last_order, act.months_active,
       qty.order_count, qty.total_items_sold, qty.revenue, qty.items_per_order, qty.revenue_per_order,
       rev.one_star, rev.five_star, rev.review_score, rev.review_row_count,
       rev.share_of_one_stars, rev.share_of_five_stars,
       s.seller_city, s.seller_state,
       dur.wait_time, dur.expected_wait_time, dur.delay_vs_expected, dur.seller_to_carrier,
       dur.carrier_to_customer
FROM act
LEFT JOIN qty USING (seller_id)
LEFT JOIN rev USING (seller_id)
LEFT JOIN sellers s USING (seller_id)
LEFT JOIN dur USING (seller_id)
), cutoffs AS (
    SELECT unnest([0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 1.0]::DOUBLE[]) AS cutoff
)
SELECT c.cutoff,
       count(*) FILTER (WHERE st.share_of_one_stars IS NULL OR st.share_of_one_stars <= c.cutoff) AS sellers_kept,
       coalesce(sum(coalesce(st.revenue, 0.0)) FILTER (WHERE st.share_of_one_stars IS NULL OR st.share_of_one_stars <= c.cutoff), 0.0) AS total_profit,
       coalesce(sum(coalesce(st.revenue, 0.0)) FILTER (WHERE st.share_of_one_stars IS NULL OR st.share_of_one_stars <= c.cutoff), 0.0)
           - (SELECT coalesce(sum(coalesce(revenue, 0.0)), 0.0) FROM st) AS profit_change
FROM cutoffs c, st GROUP BY c.cutoff
