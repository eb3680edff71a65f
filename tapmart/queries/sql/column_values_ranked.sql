SELECT
    row_number() OVER (ORDER BY count(*) DESC, tap_in_stops NULLS LAST) AS position,
    tap_in_stops AS stop_id,
    count(*) AS row_count
FROM taps
WHERE pay_amount > 0
GROUP BY tap_in_stops
