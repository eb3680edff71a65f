-- uses: trips
WITH grid AS (
    SELECT corridor_id, TIMESTAMP '2023-04-01' + to_hours(n) AS hour_start, n + 1 AS hour_number
    FROM (SELECT DISTINCT corridor_id FROM trips), range(720) hours (n)
)
SELECT grid.*, count(line_no) AS trip_count, coalesce(sum(pay_amount), 0) AS revenue
FROM grid LEFT JOIN trips ON trips.corridor_id = grid.corridor_id AND date_trunc('hour', tap_in_time) = hour_start
GROUP BY ALL
