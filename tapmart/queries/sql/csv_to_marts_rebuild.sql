-- uses: raw_csv_load
SELECT
    tap_in_time::DATE AS trip_date,
    corridor_id,
    max(corridor_name) AS corridor_name,
    count(*) AS total_trips,
    count(tap_out_stops) AS complete_trips,
    count(*) - count(tap_out_stops) AS incomplete_trips,
    sum(pay_amount) AS total_revenue,
    round(avg(pay_amount), 2) AS avg_fare,
    count(DISTINCT pay_card_id) AS unique_riders
FROM raw_csv_load
WHERE corridor_id IS NOT NULL
GROUP BY ALL
