-- uses: mart_daily_ridership
SELECT trip_date, corridor_id, total_trips, complete_trips, total_revenue, unique_riders
FROM mart_daily_ridership
