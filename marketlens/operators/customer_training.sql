-- Purchases, spending, waits and review scores of each person with an order.
WITH o AS (
    SELECT s.*, c.customer_unique_id, c.customer_state FROM shop_orders s JOIN customers c USING (customer_id)
), f AS (
    SELECT order_id, review_score FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ordinal) = 1
), latest AS (
    SELECT customer_unique_id, customer_state FROM o
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, customer_state) = 1
), spent AS (
    SELECT customer_unique_id, count(*) AS items_bought, count(DISTINCT seller_id) AS number_of_sellers,
           sum(price) AS revenue, sum(freight_value) AS freight_value
    FROM o JOIN order_items USING (order_id) GROUP BY 1
), people AS (
    SELECT customer_unique_id, count(*) AS order_count, min(order_purchase_timestamp) AS first_order,
           max(order_purchase_timestamp) AS last_order,
           avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0)
               FILTER (WHERE order_status = 'delivered') AS wait_time,
           avg(review_score) AS review_score
    FROM o LEFT JOIN f USING (order_id) GROUP BY 1
)
SELECT customer_unique_id, customer_state, order_count, first_order, last_order,
       coalesce(items_bought, 0) AS items_bought, coalesce(number_of_sellers, 0) AS number_of_sellers,
       coalesce(revenue, 0.0) AS revenue, coalesce(freight_value, 0.0) AS freight_value, wait_time, review_score
FROM people JOIN latest USING (customer_unique_id) LEFT JOIN spent USING (customer_unique_id)
