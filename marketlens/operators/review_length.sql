-- Distinct (review_id, code points of the message or 0, score).
SELECT DISTINCT review_id, CAST(length(coalesce(review_comment_message, '')) AS INTEGER) AS length_review,
       review_score
FROM order_reviews
