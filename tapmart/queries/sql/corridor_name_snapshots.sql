-- uses: trips
WITH renamings AS (
    SELECT corridor_id, trip_date AS valid_from, arg_max(corridor_name, line_no) AS name
    FROM trips
    WHERE corridor_name IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY corridor_id, trip_date
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY corridor_id ORDER BY trip_date)
)
SELECT
    corridor_id,
    row_number() OVER versions::INT AS version_no,
    name AS corridor_name,
    valid_from,
    lead(valid_from) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM renamings
WINDOW versions AS (PARTITION BY corridor_id ORDER BY valid_from)
