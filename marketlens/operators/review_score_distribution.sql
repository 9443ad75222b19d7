-- Orders and share per first-review score, a null score included.
WITH f AS (
    SELECT order_id, review_score FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ordinal) = 1
)
SELECT review_score, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM f GROUP BY review_score
