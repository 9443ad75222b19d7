WITH lines AS (
    SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.order_purchase_timestamp AS bought
    FROM order_items i JOIN shop_orders o USING (order_id)
),
asked AS (
    SELECT product_id, seller_id, bought, min(price) AS price
    FROM lines WHERE price IS NOT NULL GROUP BY ALL
)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price,
       a.price AS previous_price, a.bought AS previous_time, l.price - a.price AS price_change
FROM lines l ASOF LEFT JOIN asked a
    ON l.product_id = a.product_id AND l.seller_id = a.seller_id AND l.bought > a.bought
