WITH deliveries AS (
    SELECT DISTINCT seller_id, order_id, CAST(order_delivered_customer_date AS DATE) AS day,
           CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS late
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
totals AS (SELECT seller_id, count(*) AS n, sum(late) AS m FROM deliveries GROUP BY 1),
days AS (
    SELECT d.seller_id, d.day, n, m,
           (SELECT count(*) FROM deliveries p WHERE p.seller_id = d.seller_id AND p.day <= d.day) AS orders,
           (SELECT sum(late) FROM deliveries p WHERE p.seller_id = d.seller_id AND p.day <= d.day) AS late
    FROM (SELECT DISTINCT seller_id, day FROM deliveries) d JOIN totals USING (seller_id)
),
breaks AS (
    SELECT *, abs(n * late - m * orders) AS gap FROM days
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY abs(n * late - m * orders) DESC, day) = 1
)
SELECT seller_id, (SELECT min(day) FROM deliveries d WHERE d.seller_id = b.seller_id AND d.day > b.day) AS shift_day,
       late / orders AS late_share_before, (m - late) / (n - orders) AS late_share_after,
       gap / sqrt(n * m * (n - m)) AS statistic, gap / sqrt(n * m * (n - m)) > 1.358 AS is_shift
FROM breaks b WHERE gap > 0
