-- uses: trips
WITH resolved AS (
    SELECT
        *,
        coalesce(
            tap_in_stops, (SELECT if(count(*) = 1, min(stop_id), NULL) FROM stops WHERE stop_name = tap_in_stops_name)
        ) AS resolved_id
    FROM trips
)
SELECT
    line_no,
    corridor_id,
    coalesce(resolved.corridor_name, corridors.corridor_name) AS corridor_name,
    resolved_id AS stop_id,
    CASE WHEN resolved_id IS NULL THEN 'unresolved' WHEN tap_in_stops IS NULL THEN 'by_name' ELSE 'given' END
        AS stop_id_source,
    lat AS stop_lat,
    lon AS stop_lon
FROM resolved LEFT JOIN corridors USING (corridor_id) LEFT JOIN stops ON stops.stop_id = resolved_id
