-- uses: trips
WITH days AS (
    SELECT corridor_id, trip_date, sum(pay_amount) AS revenue, ln(if(revenue > 0, revenue, 1)) AS level
    FROM trips
    WHERE trip_date IS NOT NULL
    GROUP BY corridor_id, trip_date
),
changes AS (
    SELECT * EXCLUDE (level), level - lag(level, 1, 0) OVER (PARTITION BY corridor_id ORDER BY trip_date) AS log_change
    FROM days
),
trends AS (
    SELECT
        *,
        list(log_change) OVER (PARTITION BY corridor_id ORDER BY trip_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
            AS trend
    FROM changes
)
SELECT * EXCLUDE (trend), (log_change - list_avg(trend)) / list_stddev_samp(trend) AS sigma
FROM trends
WHERE trip_date BETWEEN '2023-04-17' AND '2023-04-30' AND list_stddev_samp(trend) >= 0.000001 AND abs(sigma) > 3
