-- Violations per (table, rule) of the nine raw tables.
WITH counts AS (
    SELECT 'shop_orders' AS table_name,
           count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS null_key,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_row,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan,
           count(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) AS bad_value,
           count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp OR order_delivered_customer_date < order_purchase_timestamp) AS time_order
    FROM shop_orders
    UNION ALL
    SELECT 'order_items',
           count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
           count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
                               OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
                               OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))),
           count(*) FILTER (WHERE price < 0 OR freight_value < 0),
           0
    FROM order_items
    UNION ALL
    SELECT 'order_reviews',
           count(*) FILTER (WHERE review_id IS NULL OR order_id IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
           count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
           count(*) FILTER (WHERE review_score < 1 OR review_score > 5),
           0
    FROM order_reviews
    UNION ALL
    SELECT 'order_payments',
           count(*) FILTER (WHERE order_id IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
           count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
           count(*) FILTER (WHERE payment_value < 0),
           0
    FROM order_payments
    UNION ALL
    SELECT 'customers',
           count(*) FILTER (WHERE customer_id IS NULL OR customer_zip_code_prefix IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)), 0, 0, 0
    FROM customers
    UNION ALL
    SELECT 'sellers',
           count(*) FILTER (WHERE seller_id IS NULL OR seller_zip_code_prefix IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)), 0, 0, 0
    FROM sellers
    UNION ALL
    SELECT 'products',
           count(*) FILTER (WHERE product_id IS NULL OR product_category_name IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), 0, 0, 0
    FROM products
    UNION ALL
    SELECT 'product_category_name_translation',
           count(*) FILTER (WHERE product_category_name IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)), 0, 0, 0
    FROM product_category_name_translation
    UNION ALL
    SELECT 'geolocation',
           count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)), 0,
           count(*) FILTER (WHERE geolocation_lat < -90 OR geolocation_lat > 90 OR geolocation_lng < -180 OR geolocation_lng > 180),
           0
    FROM geolocation
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations
FROM counts UNPIVOT (violations FOR rule IN (null_key, repeated_row, orphan, bad_value, time_order))
