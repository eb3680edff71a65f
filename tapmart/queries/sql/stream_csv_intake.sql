-- uses: raw_csv_load
WITH files AS (
    SELECT file_name, string_split(regexp_replace(lower(arg_min(line_text, line_id)), '[_"]', '', 'g'), ',') AS names
    FROM tap_lines
    GROUP BY file_name
),
counts AS (
    SELECT
        file_name,
        count(is_good) AS good_lines,
        (SELECT count(reason) FROM csv_line_fields AS own WHERE own.file_name = files.file_name) AS bad_lines,
        coalesce(array_to_string([
            name FOR name IN [
                'trans_id', 'pay_card_bank', 'pay_card_sex', 'pay_card_birth_date', 'corridor_id', 'corridor_name',
                'direction', 'tap_in_stops', 'tap_in_stops_name', 'tap_in_stops_lat', 'tap_in_stops_lon',
                'tap_out_stops', 'tap_in_time', 'tap_out_time', 'pay_amount'
            ]
            IF NOT list_contains(names, replace(name, '_', ''))
        ], ','), '') AS missing_columns,
        good_lines - count(tap_in_time) AS no_time,
        good_lines - count(pay_amount) AS no_fare,
        count(corridor_id) AS trip_count,
        coalesce(sum(pay_amount) FILTER (corridor_id IS NOT NULL), 0) AS revenue
    FROM files LEFT JOIN (SELECT *, true AS is_good FROM raw_csv_load) USING (file_name)
    GROUP BY file_name, names
)
SELECT
    * EXCLUDE (trip_count, revenue),
    CASE
        WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN good_lines = 0 THEN 'empty'
        WHEN 100 * no_time > good_lines OR 20 * no_fare > good_lines THEN 'too_many_nulls'
        ELSE 'accepted'
    END AS outcome,
    if(outcome = 'accepted', trip_count, 0) AS stored_trips,
    if(outcome = 'accepted', revenue, 0) AS stored_revenue
FROM counts
