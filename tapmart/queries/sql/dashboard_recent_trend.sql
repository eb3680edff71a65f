-- uses: trips
SELECT
    d::DATE AS trip_date,
    strftime(d, '%a') AS day_label,
    week(d)::INT AS iso_week_of_year,
    total_trips,
    week_before_trips,
    100 * (total_trips - week_before_trips) / nullif(week_before_trips, 0) AS change_pct
FROM (
    SELECT
        d,
        (SELECT count(*) FROM trips WHERE trip_date = d) AS total_trips,
        (SELECT count(*) FROM trips WHERE trip_date = d - INTERVAL 7 DAY) AS week_before_trips
    FROM generate_series(DATE '2023-04-03', DATE '2023-04-30', INTERVAL 1 DAY) days (d)
)
