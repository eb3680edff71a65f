-- uses: mart_surge_analysis
SELECT
    corridor_id,
    day_of_week,
    hour_of_day,
    trip_count,
    100 * percent_rank() OVER (ORDER BY trip_count) AS network_percentile,
    rank() OVER (PARTITION BY day_of_week, hour_of_day ORDER BY trip_count DESC)::INT AS slot_rank,
    trip_count / sum(trip_count) OVER (PARTITION BY day_of_week, hour_of_day) AS slot_share
FROM mart_surge_analysis
WHERE day_of_week IS NOT NULL
