-- One standard city and state per zip prefix, from every address and map point.
WITH a AS (
    SELECT customer_zip_code_prefix AS zip_code_prefix, customer_city AS stored, customer_state AS state FROM customers
    UNION ALL SELECT seller_zip_code_prefix, seller_city, seller_state FROM sellers
    UNION ALL SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM geolocation
), plain AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(stored)), '\s+', ' ', 'g')) AS name FROM a
), cleaned AS (
    SELECT *, CASE WHEN ends_with(name, ' - ' || lower(state)) THEN left(name, length(name) - length(state) - 3) ELSE name END AS city
    FROM plain
), cities AS (
    SELECT zip_code_prefix, city, count(*) AS n FROM cleaned GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, city) = 1
), states AS (
    SELECT zip_code_prefix, state, count(*) AS n FROM cleaned GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, state) = 1
)
SELECT zip_code_prefix, c.city, s.state, count(*) AS address_rows, count(DISTINCT stored) AS spellings, c.n / count(*) AS city_share
FROM cleaned JOIN cities c USING (zip_code_prefix) JOIN states s USING (zip_code_prefix) GROUP BY 1, 2, 3, c.n
