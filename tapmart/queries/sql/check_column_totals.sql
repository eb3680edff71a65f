-- uses: trips
SELECT
    corridor_id,
    trip_date,
    count(tap_out_stops) AS with_exit_stop,
    count(*) - count(tap_out_time) AS without_exit_time,
    count(*) AS total_trips
FROM trips
GROUP BY ALL
HAVING count(tap_out_stops) <> count(tap_out_time)
