-- Star shares and mean first-review score per product over distinct (reviewed order, product).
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
