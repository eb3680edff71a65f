-- uses: trips
WITH RECURSIVE located AS (
    SELECT stop_id, radians(lat) AS y, radians(lon) AS x FROM stops WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
links AS MATERIALIZED (
    SELECT a.stop_id AS here, b.stop_id AS there
    FROM located a JOIN located b ON b.y BETWEEN a.y - 0.00004 AND a.y + 0.00004
    WHERE sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2 <= sin(0.25 / 6371 / 2) ** 2
),
reach (stop_id, reached) AS (
    SELECT stop_id, stop_id FROM stops
    UNION
    SELECT stop_id, there FROM reach JOIN links ON here = reached
)
SELECT
    stop_id,
    min(reached) AS cluster_id,
    count(*) AS cluster_size,
    coalesce(sum(boardings), 0)::BIGINT AS cluster_boardings
FROM reach LEFT JOIN (SELECT tap_in_stops, count(*) AS boardings FROM trips GROUP BY ALL) ON tap_in_stops = reached
GROUP BY stop_id
