-- uses: mart_stop_performance
SELECT
    row_number() OVER (ORDER BY performance_score DESC NULLS LAST, stop_id, stop_name, lat, lon)::INT AS position,
    stop_id,
    stop_name,
    lat,
    lon,
    total_boardings,
    performance_score,
    position <= 20 AS in_top_twenty
FROM mart_stop_performance
QUALIFY position <= 200
