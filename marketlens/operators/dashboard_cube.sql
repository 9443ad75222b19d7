-- Sales per purchase month, customer state and product category, with every subtotal and the grand total.
WITH l AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month, c.customer_state,
           coalesce(t.product_category_name_english, 'unknown') AS category, i.order_id, c.customer_unique_id, i.price
    FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id)
    LEFT JOIN products p USING (product_id) LEFT JOIN product_category_name_translation t USING (product_category_name)
)
SELECT CASE grouping(purchase_month, customer_state, category)
           WHEN 0 THEN 'month+state+category' WHEN 1 THEN 'month+state' WHEN 2 THEN 'month+category' WHEN 3 THEN 'month'
           WHEN 4 THEN 'state+category' WHEN 5 THEN 'state' WHEN 6 THEN 'category' ELSE 'total' END AS level,
       purchase_month, customer_state, category, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers, coalesce(sum(price), 0.0) AS revenue
FROM l GROUP BY CUBE (purchase_month, customer_state, category) HAVING count(*) > 0
