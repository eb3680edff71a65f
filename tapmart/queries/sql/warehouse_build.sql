-- uses: trips, mart_daily_ridership, mart_corridor_stats, mart_stop_performance, mart_surge_analysis
SELECT 'stg_stops' AS relation, count(*) AS row_count, NULL::BIGINT AS trip_total FROM stops
UNION ALL SELECT 'stg_corridors', count(*), NULL FROM corridors
UNION ALL SELECT 'stg_transactions', count(*), NULL FROM trips
UNION ALL SELECT 'int_trips_enriched', count(*), NULL FROM trips
UNION ALL SELECT 'mart_daily_ridership', count(*), (SELECT count(*) FROM trips) FROM mart_daily_ridership
UNION ALL SELECT 'mart_corridor_stats', count(*), (SELECT count(*) FROM trips) FROM mart_corridor_stats
UNION ALL SELECT 'mart_stop_performance', count(*), (SELECT count(tap_in_stops) FROM trips) FROM mart_stop_performance
UNION ALL SELECT 'mart_surge_analysis', count(*), (SELECT count(*) FROM trips) FROM mart_surge_analysis
