WITH exported AS (
    SELECT corridor_id, tap_in_time::DATE AS trip_date, sum(pay_amount) AS taps_revenue, count(*) AS taps_rows
    FROM taps
    GROUP BY ALL
),
mirrored AS (
    SELECT corridor_id, tap_in_time::DATE AS trip_date, sum(pay_amount) AS mirror_revenue, count(*) AS mirror_rows
    FROM taps_mirror
    GROUP BY ALL
)
SELECT
    corridor_id,
    trip_date,
    CASE WHEN taps_rows IS NULL THEN 'mirror' WHEN mirror_rows IS NULL THEN 'taps' ELSE 'both' END AS side,
    taps_revenue,
    mirror_revenue,
    abs(coalesce(taps_revenue, 0) - coalesce(mirror_revenue, 0)) AS difference,
    difference > 1000 AS over_absolute,
    if(taps_revenue > 0, difference / taps_revenue > 0.01, false) AS over_relative
FROM exported FULL JOIN mirrored USING (corridor_id, trip_date)
WHERE over_absolute OR over_relative
