WITH kinds AS (
    SELECT p.key AS property,
           CASE p.type WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'json' WHEN 'ARRAY' THEN 'json'
                WHEN 'DOUBLE' THEN 'double' ELSE 'bigint' END AS kind
    FROM (SELECT props FROM events WHERE json_valid(props) AND json_type(props) = 'OBJECT') e, json_each(e.props) p
    WHERE p.type <> 'NULL'
),
types AS (
    SELECT property, count(*) AS n, CASE WHEN bool_or(kind = 'double') THEN 'double' ELSE min(kind) END AS column_type
    FROM kinds GROUP BY property, CASE WHEN kind IN ('bigint', 'double') THEN 'number' ELSE kind END
)
SELECT property, column_type, CAST(sum(n) OVER (PARTITION BY property) AS BIGINT) AS value_count,
       CAST(sum(n) OVER (PARTITION BY property) - n AS BIGINT) AS conflicts
FROM types
QUALIFY row_number() OVER (PARTITION BY property ORDER BY n DESC, column_type) = 1
