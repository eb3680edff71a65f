-- uses: trips
SELECT
    corridor_id,
    direction,
    unnest(['median', 'upper_quartile']) AS metric,
    unnest(q) AS observed,
    unnest([q[1] BETWEEN 10 AND 45, q[2] <= 60]) IS NOT false AS passed
FROM (SELECT corridor_id, direction, quantile_cont(minutes, [0.5, 0.75]) AS q FROM trips GROUP BY ALL)
