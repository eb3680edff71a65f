-- uses: trips, mart_daily_ridership
SELECT
    mart.*,
    CASE WHEN loaded_at < '2023-04-15' THEN 1 WHEN loaded_at < '2023-04-29' THEN 2 ELSE 3 END AS last_load
FROM mart_daily_ridership mart
JOIN (SELECT trip_date, corridor_id, max(loaded_at) AS loaded_at FROM trips GROUP BY ALL) loads
    ON mart.corridor_id = loads.corridor_id AND mart.trip_date IS NOT DISTINCT FROM loads.trip_date
