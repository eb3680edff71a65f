-- uses: trips
SELECT
    isodow(tap_in_time) AS day_of_week,
    hour(tap_in_time) AS hour_of_day,
    strftime(min(tap_in_time), '%a') AS day_label,
    count(*) AS trip_count,
    count(*) / avg(count(*)) OVER () AS demand_index
FROM trips
WHERE tap_in_time IS NOT NULL
GROUP BY day_of_week, hour_of_day
