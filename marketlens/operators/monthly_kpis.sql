-- Orders, deliveries, line revenue, mean wait and mean first-review score per purchase month.
WITH f AS (
    SELECT order_id, review_score FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ordinal) = 1
), rev AS (
    SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY order_id
)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
       count(*) AS orders,
       count(*) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
       coalesce(sum(rev.revenue), 0.0) AS revenue,
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0)
           FILTER (WHERE o.order_status = 'delivered') AS mean_wait_time,
       avg(f.review_score) AS mean_review_score
FROM shop_orders o LEFT JOIN rev USING (order_id) LEFT JOIN f USING (order_id)
GROUP BY 1
