WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM geolocation GROUP BY 1
),
offers AS (
    SELECT DISTINCT i.seller_id, t.product_category_name_english AS category
    FROM order_items i JOIN products p USING (product_id)
    JOIN product_category_name_translation t USING (product_category_name)
),
pairs AS (
    SELECT c.zip AS customer_zip_code_prefix, o.category, o.seller_id,
           pow(sin(radians(s.lat - c.lat) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - c.lng) / 2), 2) AS h
    FROM (SELECT * FROM points WHERE zip IN (SELECT customer_zip_code_prefix FROM customers)) c
    CROSS JOIN offers o
    JOIN sellers USING (seller_id)
    JOIN points s ON s.zip = seller_zip_code_prefix
)
SELECT customer_zip_code_prefix, category,
       CAST(row_number() OVER nearest AS INTEGER) AS rank, seller_id,
       2 * 6371.0088 * asin(sqrt(least(h, 1))) AS distance_km
FROM pairs
WINDOW nearest AS (PARTITION BY customer_zip_code_prefix, category ORDER BY h, seller_id)
QUALIFY row_number() OVER nearest <= 3
