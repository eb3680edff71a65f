WITH exported AS (SELECT trans_id, count(*) AS num_rows FROM taps GROUP BY ALL),
mirrored AS (SELECT trans_id, count(*) AS num_rows FROM taps_mirror GROUP BY ALL)
SELECT 'taps' AS side, * FROM (FROM exported EXCEPT FROM mirrored)
UNION ALL
SELECT 'mirror', * FROM (FROM mirrored EXCEPT FROM exported)
