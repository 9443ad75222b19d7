-- Great-circle km (R = 6371.0088) from seller centroid to customer centroid per stored line.
WITH c AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
           radians(avg(geolocation_lng)) AS lng
    FROM geolocation GROUP BY 1
), p AS (
    SELECT i.order_id, i.order_item_id, i.seller_id, sc.lat AS lat1, sc.lng AS lng1,
           cc.lat AS lat2, cc.lng AS lng2
    FROM order_items i
    JOIN sellers s ON s.seller_id = i.seller_id
    JOIN c sc ON sc.zip = s.seller_zip_code_prefix
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN customers cu ON cu.customer_id = o.customer_id
    JOIN c cc ON cc.zip = cu.customer_zip_code_prefix
)
SELECT order_id, order_item_id, seller_id,
       2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin((lng2 - lng1) / 2), 2))))
       AS distance_km
FROM p
