-- uses: trips
SELECT
    corridor_id,
    unnest(['min', 'max', 'sum', 'mean', 'stdev']) AS metric,
    unnest([lowest, highest, total, mean, stdev]) AS observed,
    unnest([lowest >= 0, highest <= 20000, total > 0, mean BETWEEN 0 AND 10000, stdev <= 2499]) IS NOT false AS passed
FROM (
    SELECT
        corridor_id,
        min(pay_amount) AS lowest,
        max(pay_amount) AS highest,
        sum(pay_amount) AS total,
        avg(pay_amount) AS mean,
        stddev_samp(pay_amount) AS stdev
    FROM trips
    GROUP BY corridor_id
)
