-- uses: trip_arcs
SELECT
    if(length_km >= 20, 11, floor(length_km / 2) + 1)::BIGINT AS band,
    count(*) AS trip_count,
    sum(pay_amount) AS total_revenue,
    avg(length_km) AS avg_km,
    avg(miles) AS avg_miles
FROM (SELECT pay_amount, arc * 3961 AS miles, miles * 1.60934 AS length_km FROM trip_arcs)
GROUP BY band
