-- Mean latitude and longitude of every point of each zip prefix.
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM geolocation GROUP BY geolocation_zip_code_prefix
