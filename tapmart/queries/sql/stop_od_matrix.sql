-- uses: trips
SELECT
    tap_in_stops AS origin_stop_id,
    tap_out_stops AS destination_stop_id,
    count(*) AS trip_count,
    count(DISTINCT pay_card_id) AS unique_riders,
    avg(minutes) AS avg_duration_min,
    count(*) / sum(count(*)) OVER (PARTITION BY tap_in_stops) AS origin_share
FROM trips
WHERE tap_in_stops IS NOT NULL AND tap_out_stops IS NOT NULL
GROUP BY tap_in_stops, tap_out_stops
