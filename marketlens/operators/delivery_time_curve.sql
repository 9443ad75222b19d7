WITH waits AS (
    SELECT c.customer_state, order_delivered_customer_date IS NOT NULL AS arrived,
           CAST(greatest(0, floor(epoch(coalesce(order_delivered_customer_date,
                                                 (SELECT max(order_delivered_customer_date) FROM shop_orders))
                                        - order_purchase_timestamp) / 86400)) AS INTEGER) AS days_waited
    FROM shop_orders JOIN customers c USING (customer_id)
    WHERE order_delivered_customer_date IS NOT NULL OR order_status NOT IN ('canceled', 'unavailable')
),
counts AS (
    SELECT d.customer_state, d.days_waited, d.deliveries,
           (SELECT count(*) FROM waits w WHERE w.customer_state = d.customer_state AND w.days_waited >= d.days_waited) AS at_risk
    FROM (SELECT customer_state, days_waited, count(*) AS deliveries FROM waits WHERE arrived GROUP BY ALL) d
)
SELECT customer_state, days_waited, at_risk, deliveries,
       product(1 - deliveries / at_risk) OVER (PARTITION BY customer_state ORDER BY days_waited) AS share_waiting
FROM counts
