-- Sellers ranked 10 or better by revenue, ties kept.
WITH r AS (
    SELECT seller_id, coalesce(sum(price), 0.0) AS revenue FROM order_items GROUP BY seller_id
), k AS (
    SELECT seller_id, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM r
)
SELECT * FROM k WHERE revenue_rank <= 10
