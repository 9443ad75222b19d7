-- Paid total against price plus freight of the distinct lines per order, with the gap;
-- unknown where a line has no price.
WITH p AS (
    SELECT order_id, count(*) AS payments, sum(CAST(payment_value AS DECIMAL(28, 10))) AS paid
    FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
), l AS (
    SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items WHERE order_id IS NOT NULL
), d AS (
    SELECT order_id, count(*) AS lines,
           CASE WHEN count(price) = count(*)
                THEN sum(CAST(price AS DECIMAL(28, 10)) + coalesce(CAST(freight_value AS DECIMAL(28, 10)), 0)) END AS due
    FROM l GROUP BY order_id
), j AS (
    SELECT coalesce(p.order_id, d.order_id) AS order_id, coalesce(p.payments, 0) AS payments, coalesce(d.lines, 0) AS lines,
           coalesce(p.paid, 0) AS paid, CASE WHEN d.order_id IS NULL THEN 0 ELSE d.due END AS due
    FROM p FULL JOIN d ON p.order_id = d.order_id
)
SELECT order_id, CAST(payments AS BIGINT) AS payments, CAST(lines AS BIGINT) AS lines, CAST(paid AS DOUBLE) AS paid,
       CAST(due AS DOUBLE) AS due, CAST(paid - due AS DOUBLE) AS gap, abs(paid - due) > 0.01 AS is_mismatch
FROM j
