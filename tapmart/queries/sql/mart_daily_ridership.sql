-- uses: trips
SELECT
    trip_date,
    corridor_id,
    max(corridor_name) AS corridor_name,
    count(line_no) AS total_trips,
    count(tap_out_stops) AS complete_trips,
    total_trips - complete_trips AS incomplete_trips,
    sum(pay_amount) AS total_revenue,
    round(total_revenue / count(pay_amount), 2) AS avg_fare,
    count(DISTINCT pay_card_id) AS unique_riders
FROM trips
GROUP BY trip_date, corridor_id
