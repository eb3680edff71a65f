-- uses: trips
SELECT
    *,
    100 * percent_rank() OVER (ORDER BY total_boardings) AS volume_percentile,
    100 * percent_rank() OVER (ORDER BY total_revenue) AS revenue_percentile,
    (volume_percentile + revenue_percentile) / 2 AS rank_score,
    (total_boardings - avg(total_boardings) OVER ()) / nullif(stddev_samp(total_boardings) OVER (), 0) AS volume_z
FROM (
    SELECT tap_in_stops AS stop_id, count(*) AS total_boardings, coalesce(sum(pay_amount), 0) AS total_revenue
    FROM trips
    WHERE tap_in_stops IS NOT NULL
    GROUP BY ALL
)
