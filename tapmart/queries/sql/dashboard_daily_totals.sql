-- uses: trips
SELECT trip_date, count(*) AS total_trips, coalesce(sum(pay_amount), 0) AS total_revenue
FROM trips
WHERE trip_date IS NOT NULL
GROUP BY trip_date
