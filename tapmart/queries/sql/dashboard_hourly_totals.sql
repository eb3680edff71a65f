-- uses: trips
SELECT corridor_id, hour(tap_in_time) AS hour_of_day, count(*) AS trip_count
FROM trips
WHERE tap_in_time IS NOT NULL
GROUP BY GROUPING SETS ((corridor_id, hour_of_day), (hour_of_day))
