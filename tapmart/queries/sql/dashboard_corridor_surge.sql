-- uses: mart_surge_analysis
SELECT
    corridor_id,
    day_of_week,
    hour_of_day,
    ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week] AS day_label,
    trip_count,
    demand_index
FROM mart_surge_analysis
WHERE day_of_week IS NOT NULL
