-- uses: trips
SELECT
    corridor_id,
    count(minutes) AS timed_trips,
    quantile_cont(minutes, 0.5) AS median_min,
    quantile_cont(minutes, 0.9) AS p90_min,
    quantile_cont(minutes, 0.99) AS p99_min,
    (SELECT quantile_cont(minutes, 0.5) FROM trips) AS network_median_min
FROM trips
GROUP BY corridor_id
