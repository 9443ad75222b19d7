-- For every sale, the seller's orders, deliveries and reviews stamped strictly before it.
WITH s AS (
    SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d,
           order_estimated_delivery_date AS e
    FROM order_items JOIN shop_orders USING (order_id)
), r AS (
    SELECT DISTINCT s.seller_id, x.row_ordinal, x.review_answer_timestamp AS a, x.review_score
    FROM order_reviews x JOIN s USING (order_id)
), bought AS (
    SELECT s.seller_id, s.order_id, count(*) FILTER (WHERE p.t < s.t) AS past_orders,
           count(*) FILTER (WHERE p.d < s.t) AS past_deliveries,
           avg((epoch_us(p.d) - epoch_us(p.t)) / 86400000000.0) FILTER (WHERE p.d < s.t) AS past_wait_time,
           avg(CAST(p.d > p.e AS INTEGER)) FILTER (WHERE p.d < s.t) AS past_late_share
    FROM s JOIN s p USING (seller_id) GROUP BY 1, 2
), reviewed AS (
    SELECT s.seller_id, s.order_id, count(r.row_ordinal) AS past_reviews, avg(r.review_score) AS past_review_score
    FROM s LEFT JOIN r ON r.seller_id = s.seller_id AND r.a < s.t GROUP BY 1, 2
)
SELECT order_id, seller_id, past_orders, past_deliveries, past_wait_time, past_late_share, past_reviews, past_review_score
FROM bought JOIN reviewed USING (seller_id, order_id)
