SELECT 'stop_form' AS check_name, line_no, tap_in_stops AS checked_value
FROM taps
WHERE NOT (starts_with(checked_value, 'K') AND length(checked_value) = 6)
UNION ALL
SELECT 'test_card', line_no, pay_card_name AS v FROM taps WHERE starts_with(v, 'TEST ')
UNION ALL
SELECT 'corridor_any', line_no, corridor_id AS v
FROM taps
WHERE NOT (v[1] BETWEEN '4' AND '8' OR v[1] = 'Q' AND length(v) = 3 OR starts_with(v, 'ZX.'))
UNION ALL
SELECT 'route_all', line_no, corridor_name AS v FROM taps WHERE v NOT LIKE '% - %' OR v NOT LIKE '_% _%'
UNION ALL
SELECT 'entry_placeholder', line_no, tap_in_stops_name AS v FROM taps WHERE v LIKE 'UNKNOWN%99'
UNION ALL
SELECT 'exit_placeholder', line_no, tap_out_stops_name AS v
FROM taps
WHERE v = 'N/A' OR starts_with(v, 'UNKNOWN') OR ends_with(v, ' ')
