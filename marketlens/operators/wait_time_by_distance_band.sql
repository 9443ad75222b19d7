-- Orders, mean wait, late share and mean score per 100 km distance band.
WITH t AS (
WITH t AS (
WITH first_review AS (
    SELECT order_id, review_score, review_comment_title AS title,
           review_comment_message AS message
    FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ordinal) = 1
), totals AS (
    SELECT order_id,
           CAST(sum(order_item_id) AS BIGINT) AS number_of_items,
           count(DISTINCT seller_id) AS number_of_sellers,
           coalesce(sum(price), 0.0) AS revenue,
           coalesce(sum(freight_value), 0.0) AS freight_value
    FROM order_items GROUP BY order_id
), timed AS (
    SELECT order_id,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS wait_time,
           (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS expected_wait_time,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay,
           order_status
    FROM shop_orders WHERE order_status = 'delivered'
)
SELECT t.order_id, t.wait_time, t.expected_wait_time,
       CASE WHEN t.delay < 0 THEN 0.0 ELSE t.delay END AS delay_vs_expected,
       t.order_status,
       CAST(CASE WHEN r.review_score = 5 THEN 1 ELSE 0 END AS INTEGER) AS dim_is_five_star,
       CAST(CASE WHEN r.review_score = 1 THEN 1 ELSE 0 END AS INTEGER) AS dim_is_one_star,
       r.review_score,
       CASE WHEN r.title IS NULL AND r.message IS NULL THEN 'no review'
            ELSE coalesce(r.title, '') || coalesce(r.message, '') END AS review_all,
       i.number_of_items, i.number_of_sellers, i.revenue, i.freight_value
FROM timed t JOIN first_review r USING (order_id) JOIN totals i USING (order_id)
WHERE t.wait_time IS NOT NULL AND r.review_score IS NOT NULL
), d AS (
WITH d AS (
WITH c AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
           radians(avg(geolocation_lng)) AS lng
    FROM geolocation GROUP BY 1
), p AS (
    SELECT i.order_id, i.order_item_id, i.seller_id, sc.lat AS lat1, sc.lng AS lng1,
           cc.lat AS lat2, cc.lng AS lng2
    FROM order_items i
    JOIN sellers s ON s.seller_id = i.seller_id
    JOIN c sc ON sc.zip = s.seller_zip_code_prefix
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN customers cu ON cu.customer_id = o.customer_id
    JOIN c cc ON cc.zip = cu.customer_zip_code_prefix
)
SELECT order_id, order_item_id, seller_id,
       2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin((lng2 - lng1) / 2), 2))))
       AS distance_km
FROM p
)
SELECT order_id, avg(distance_km) AS distance_km FROM d GROUP BY order_id
)
SELECT t.*, d.distance_km FROM t JOIN d USING (order_id)
)
SELECT CAST(100 * floor(distance_km / 100) AS INTEGER) AS band_km, count(*) AS orders,
       avg(wait_time) AS mean_wait_time,
       avg(CASE WHEN delay_vs_expected > 0 THEN 1.0 ELSE 0.0 END) AS late_share,
       avg(review_score) AS mean_review_score
FROM t GROUP BY 1
