-- uses: mart_corridor_stats
SELECT
    corridor_id AS id,
    corridor_name AS name,
    total_trips AS trips,
    complete_trips AS complete,
    completion_rate_pct AS completion_pct,
    unique_riders,
    avg_distance_km AS avg_dist_km,
    avg_duration_min AS avg_dur_min,
    row_number() OVER (ORDER BY corridor_id)::INT AS selector_position
FROM mart_corridor_stats
