-- Unweighted means of product features and order and item totals per English category.
WITH pt AS (
WITH lst AS (
SELECT p.product_id, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       t.product_category_name_english AS category,
       p.product_weight_g / 1000.0 AS product_mass_kg,
       p.product_length_cm * p.product_height_cm * p.product_width_cm / 1000.0 AS volume_litres
FROM products p
LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
), rf AS (
WITH f AS (
    SELECT order_id, review_score FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ordinal) = 1
), pairs AS (
    SELECT DISTINCT order_id, product_id FROM order_items
)
SELECT product_id,
       avg(CASE WHEN review_score = 5 THEN 1.0 ELSE 0.0 END) AS share_of_five_stars,
       avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS share_of_one_stars,
       avg(review_score) AS review_score
FROM pairs JOIN f USING (order_id) GROUP BY product_id
), ps AS (
WITH s AS (
    SELECT product_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items_sold,
           avg(price) AS mean_price
    FROM order_items GROUP BY product_id
)
SELECT p.product_id, coalesce(s.n_orders, 0) AS n_orders, coalesce(s.n_items_sold, 0) AS n_items_sold,
       s.mean_price, s.n_orders * s.mean_price AS total_revenue
FROM products p LEFT JOIN s USING (product_id)
), pw AS (
WITH w AS (
    SELECT order_id,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS wait_time
    FROM shop_orders WHERE order_status = 'delivered'
), pairs AS (
    SELECT DISTINCT order_id, product_id FROM order_items
)
SELECT product_id, avg(wait_time) AS wait_time FROM pairs JOIN w USING (order_id) GROUP BY product_id
)
SELECT lst.*, rf.share_of_five_stars, rf.share_of_one_stars, rf.review_score,
       ps.n_orders, ps.n_items_sold, ps.mean_price, ps.total_revenue, pw.wait_time
FROM lst LEFT JOIN rf USING (product_id) LEFT JOIN ps USING (product_id) LEFT JOIN pw USING (product_id)
)
SELECT category, avg(product_mass_kg) AS mean_product_mass,
       avg(volume_litres) AS mean_product_volume_litres, avg(review_score) AS mean_review_score,
       avg(wait_time) AS mean_wait_time, CAST(sum(n_orders) AS BIGINT) AS total_orders,
       CAST(sum(n_items_sold) AS BIGINT) AS total_items_sold,
       avg(share_of_one_stars) AS mean_share_of_one_stars,
       avg(share_of_five_stars) AS mean_share_of_five_stars, avg(mean_price) AS mean_price,
       avg(mean_price) * sum(n_items_sold) AS total_revenue
FROM pt WHERE category IS NOT NULL GROUP BY category
