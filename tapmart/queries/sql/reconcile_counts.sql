SELECT
    corridor_id,
    taps_rows,
    mirror_rows,
    taps_stops,
    mirror_stops,
    coalesce(taps_rows, 0) = coalesce(mirror_rows, 0) AS rows_equal,
    coalesce(taps_stops, 0) = coalesce(mirror_stops, 0) AS stops_equal,
    coalesce(abs(taps_rows - mirror_rows), 0) AS row_gap,
    CASE WHEN mirror_rows > taps_rows THEN row_gap WHEN mirror_rows = taps_rows THEN 1 ELSE 0 END AS mirror_excess
FROM (SELECT corridor_id, count(*) AS taps_rows, count(DISTINCT tap_in_stops) AS taps_stops FROM taps GROUP BY ALL)
FULL JOIN (
    SELECT corridor_id, count(*) AS mirror_rows, count(DISTINCT tap_in_stops) AS mirror_stops
    FROM taps_mirror
    GROUP BY ALL
) USING (corridor_id)
WHERE corridor_id IS NOT NULL
