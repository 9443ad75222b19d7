WITH travelled AS (
    SELECT DISTINCT order_id, seller_state, customer_state, order_delivered_carrier_date AS sent,
           order_delivered_customer_date AS arrived,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM shop_orders JOIN order_items USING (order_id) JOIN sellers USING (seller_id) JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
late_weeks AS (
    SELECT seller_state, customer_state, CAST(date_trunc('week', arrived) AS DATE) AS week
    FROM travelled GROUP BY ALL HAVING count(*) >= 2 AND 2 * count(*) FILTER (is_late) >= count(*)
),
starts AS (
    SELECT * FROM late_weeks w
    WHERE NOT EXISTS (SELECT 1 FROM late_weeks p WHERE p.seller_state = w.seller_state
                      AND p.customer_state = w.customer_state AND p.week = w.week - 7)
),
spells AS (
    SELECT s.seller_state, s.customer_state, s.week AS spell_start,
           (SELECT min(e.week) + 7 FROM late_weeks e
            WHERE e.seller_state = s.seller_state AND e.customer_state = s.customer_state AND e.week >= s.week
              AND NOT EXISTS (SELECT 1 FROM late_weeks n WHERE n.seller_state = e.seller_state
                              AND n.customer_state = e.customer_state AND n.week = e.week + 7)) AS spell_end
    FROM starts s
)
SELECT order_id, seller_state, customer_state, spell_start, spell_end,
       epoch(least(arrived, spell_end) - greatest(sent, spell_start)) / 86400 AS days_in_spell
FROM travelled JOIN spells USING (seller_state, customer_state)
WHERE sent < arrived AND least(arrived, spell_end) > greatest(sent, spell_start)
