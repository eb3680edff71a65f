-- uses: trips
SELECT
    'line_no' AS check_name,
    NULL::VARCHAR AS corridor_id,
    lag(line_no) OVER (ORDER BY line_no) AS previous_no,
    line_no AS current_no
FROM taps
QUALIFY current_no <> previous_no + 1
UNION ALL BY NAME
SELECT
    'service_day' AS check_name,
    corridor_id,
    lag(trip_date) OVER (PARTITION BY corridor_id ORDER BY trip_date) AS previous_day,
    trip_date AS current_day
FROM (SELECT DISTINCT corridor_id, trip_date FROM trips)
QUALIFY current_day <> previous_day + 1
