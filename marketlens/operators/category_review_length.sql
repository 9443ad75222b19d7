-- Reviewed rows, mean message length and mean score per English category.
WITH rt AS (
WITH rc AS (
SELECT DISTINCT v.review_id, i.order_id, t.product_category_name_english AS product_category_name
FROM order_items i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN order_reviews v ON v.order_id = i.order_id
), rl AS (
SELECT DISTINCT review_id, CAST(length(coalesce(review_comment_message, '')) AS INTEGER) AS length_review,
       review_score
FROM order_reviews
)
SELECT DISTINCT rc.review_id, rc.order_id, rc.product_category_name, rl.length_review, rl.review_score
FROM rc LEFT JOIN rl ON rl.review_id = rc.review_id
)
SELECT product_category_name AS category, count(review_id) AS review_rows,
       avg(length_review) FILTER (WHERE review_id IS NOT NULL) AS mean_length,
       avg(review_score) FILTER (WHERE review_id IS NOT NULL) AS mean_score
FROM rt WHERE product_category_name IS NOT NULL GROUP BY 1
