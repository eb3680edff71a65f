WITH periods AS (
    SELECT 'service_hour' AS check_name, t AS period_start, t + INTERVAL 1 HOUR AS period_end
    FROM range(TIMESTAMP '2023-04-01', TIMESTAMP '2023-05-01', INTERVAL 1 HOUR) hours (t)
    WHERE hour(t) BETWEEN 5 AND 22
    UNION ALL
    SELECT 'two_days', t, t + INTERVAL 2 DAY
    FROM (SELECT unnest(range(min(tap_in_time)::DATE, max(tap_in_time)::DATE, INTERVAL 2 DAY)) AS t FROM taps)
)
SELECT check_name, period_start
FROM periods ANTI JOIN taps ON tap_in_time >= period_start AND tap_in_time < period_end
UNION ALL
SELECT 'corridor_day', t
FROM range(TIMESTAMP '2023-04-01', TIMESTAMP '2023-05-01', INTERVAL 1 DAY) days (t)
ANTI JOIN (FROM taps WHERE corridor_id = 'ZX.68') ON tap_in_time::DATE = t
