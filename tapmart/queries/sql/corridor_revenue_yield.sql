-- uses: trip_arcs
SELECT
    corridor_id,
    total_trips,
    is_free,
    coalesce(measured, 0) AS measured_trips,
    passenger_km,
    measured_revenue,
    coalesce(suspects, 0) AS suspect_trips,
    suspect_km,
    suspect_revenue,
    measured_revenue / passenger_km AS revenue_per_km
FROM (SELECT corridor_id, count(*) AS total_trips, max(abs(pay_amount)) = 0 AS is_free FROM trip_arcs GROUP BY ALL)
LEFT JOIN (
    SELECT corridor_id, count(*) AS measured, sum(km) AS passenger_km, sum(pay_amount) AS measured_revenue,
        count(*) FILTER (km > 100) AS suspects,
        sum(km) FILTER (km > 100) AS suspect_km,
        sum(pay_amount) FILTER (km > 100) AS suspect_revenue
    FROM trip_arcs
    WHERE pay_amount IS NOT NULL AND km > 0
    GROUP BY ALL
) USING (corridor_id)
