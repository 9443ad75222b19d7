-- Share of each month's new customers who buy in later months.
WITH o AS (
    SELECT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month
    FROM shop_orders JOIN customers USING (customer_id)
), p AS (
    SELECT customer_unique_id, min(month) AS cohort FROM o GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM p GROUP BY 1
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_unique_id) AS active_customers,
       count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM o JOIN p USING (customer_unique_id) JOIN sizes USING (cohort) GROUP BY 1, 2, 3
