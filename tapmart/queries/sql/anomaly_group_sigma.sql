-- uses: trips
SELECT
    stop_id,
    revenue,
    avg(revenue) OVER () AS mean_revenue,
    stddev_samp(revenue) OVER () AS stdev_revenue,
    (revenue - mean_revenue) / nullif(stdev_revenue, 0) AS sigma
FROM (SELECT tap_in_stops AS stop_id, sum(pay_amount) AS revenue FROM trips WHERE stop_id IS NOT NULL GROUP BY ALL)
QUALIFY abs(sigma) > 3
