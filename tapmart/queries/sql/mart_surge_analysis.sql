-- uses: trips
SELECT
    corridor_id,
    max(corridor_name) AS corridor_name,
    isodow(tap_in_time) AS day_of_week,
    hour(tap_in_time) AS hour_of_day,
    count(line_no) AS trip_count,
    count(DISTINCT pay_card_id) AS unique_riders,
    round(count(line_no) / avg(count(line_no)::DOUBLE) OVER (PARTITION BY corridor_id), 3) AS demand_index
FROM trips
GROUP BY corridor_id, isodow(tap_in_time), hour(tap_in_time)
