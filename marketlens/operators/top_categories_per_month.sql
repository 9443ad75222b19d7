-- The three English categories with the highest line revenue per purchase month, ties kept.
WITH r AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
           t.product_category_name_english AS category, coalesce(sum(i.price), 0.0) AS revenue
    FROM order_items i JOIN shop_orders o USING (order_id)
    JOIN products p ON p.product_id = i.product_id
    JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
    GROUP BY 1, 2
), k AS (
    SELECT *, CAST(rank() OVER (PARTITION BY purchase_month ORDER BY revenue DESC) AS INTEGER) AS category_rank
    FROM r
)
SELECT * FROM k WHERE category_rank <= 3
