-- Distinct (review, order, English category) reachable from the order lines.
SELECT DISTINCT v.review_id, i.order_id, t.product_category_name_english AS product_category_name
FROM order_items i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN order_reviews v ON v.order_id = i.order_id
