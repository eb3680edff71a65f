-- uses: trip_arcs
SELECT
    corridor_id,
    max(corridor_name) AS corridor_name,
    count(line_no) AS total_trips,
    count_if(is_complete)::BIGINT AS complete_trips,
    round(100 * complete_trips / total_trips, 2) AS completion_rate_pct,
    count(DISTINCT trip_date) AS active_days,
    count(DISTINCT pay_card_id) AS unique_riders,
    sum(pay_amount) AS total_revenue,
    round(sum(round(km * 1000)) / count(km)) / 1000 AS avg_distance_km,
    round(sum(minutes) / count(minutes), 1) AS avg_duration_min
FROM trip_arcs
GROUP BY corridor_id
