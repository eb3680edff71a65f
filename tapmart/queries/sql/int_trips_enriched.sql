-- uses: stg_transactions, trip_arcs
SELECT
    staged.*,
    arcs.trip_date,
    hour(arcs.tap_in_time) AS hour_of_day,
    isodow(arcs.trip_date) AS day_of_week,
    arcs.minutes AS duration_min,
    arcs.km AS distance_km,
    arcs.is_complete AS is_complete_trip
FROM stg_transactions staged JOIN trip_arcs arcs USING (line_no)
