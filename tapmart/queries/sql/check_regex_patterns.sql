SELECT 'transaction_form' AS check_name, line_no, trans_id AS checked_value
FROM taps
WHERE NOT regexp_full_match(trans_id, '[A-Z0-9]{12}')
UNION ALL
SELECT 'test_card', line_no, pay_card_name AS v FROM taps WHERE regexp_matches(v, '^[Tt][Ee][Ss][Tt] ')
UNION ALL
SELECT 'corridor_any', line_no, corridor_id AS v
FROM taps
WHERE NOT regexp_full_match(v, '[0-9]+[A-Z]?|[A-Z]+[.]?[0-9]+')
UNION ALL
SELECT 'card_all', line_no, pay_card_id AS v
FROM taps
WHERE NOT regexp_full_match(v, '[0-9]{16}') OR v = repeat('0', 16)
UNION ALL
SELECT 'entry_notice', line_no, tap_in_stops_name AS v
FROM taps
WHERE regexp_matches(v, '[0-9]') AND contains(v, 'notice')
UNION ALL
SELECT 'exit_odd', line_no, tap_out_stops_name AS v FROM taps WHERE regexp_matches(v, '[0-9]') OR ends_with(v, ' ')
