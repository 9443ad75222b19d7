-- Star counts, mean score and shares per seller over distinct (line, review of its order) rows.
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
