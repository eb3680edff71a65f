-- uses: int_trips_enriched
WITH counts AS (
    SELECT
        count(*) - count(COLUMNS(['transaction_id', 'is_complete_trip', 'trip_date', 'hour_of_day', 'day_of_week']))
            AS "\0 not_null",
        (
            SELECT count(transaction_id)
            FROM (SELECT transaction_id FROM int_trips_enriched GROUP BY ALL HAVING count(*) > 1)
        ) AS "transaction_id unique",
        count(*) FILTER (hour_of_day NOT BETWEEN 0 AND 23) AS "hour_of_day range",
        count(*) FILTER (day_of_week NOT BETWEEN 1 AND 7) AS "day_of_week range",
        count(*) FILTER (duration_min NOT BETWEEN 0 AND 300) AS "duration_min range",
        count(*) FILTER (distance_km NOT BETWEEN 0 AND 100) AS "distance_km range"
    FROM int_trips_enriched
)
SELECT
    'int_trips_enriched' AS model,
    split_part(title, ' ', 1) AS column_name,
    split_part(title, ' ', 2) AS check_type,
    failures,
    if(failures = 0, 'pass', 'error') AS status
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME title VALUE failures)
