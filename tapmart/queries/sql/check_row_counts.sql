-- uses: trips
SELECT
    'corridor_day' AS check_name,
    corridor_id,
    trip_date,
    count(*) AS row_count,
    count(*) BETWEEN 2 AND 10000 AS passed
FROM trips
GROUP BY corridor_id, trip_date
UNION ALL SELECT 'stops_size', NULL, NULL, count(*), count(*) = 5250 FROM stops
UNION ALL SELECT 'corridors_size', NULL, NULL, count(*), count(*) = 221 FROM corridors
UNION ALL SELECT 'trips_size', NULL, NULL, count(*), count(*) > 180000 FROM trips
