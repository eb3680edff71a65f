WITH past AS (FROM taps WHERE tap_in_time <= TIMESTAMP '2023-05-01')
SELECT *, coalesce(most_recent < TIMESTAMP '2023-04-29', check_name = 'table_past') AS stale
FROM (
    SELECT 'corridor_any' AS check_name, corridor_id, max(tap_in_time) AS most_recent
    FROM taps
    WHERE corridor_id IS NOT NULL
    GROUP BY corridor_id
    UNION ALL
    SELECT 'corridor_past', corridor_id, max(tap_in_time) FROM past WHERE corridor_id IS NOT NULL GROUP BY corridor_id
    UNION ALL
    SELECT 'table_any', NULL, max(tap_in_time) FROM taps
    UNION ALL
    SELECT 'table_past', NULL, max(tap_in_time) FROM past
)
