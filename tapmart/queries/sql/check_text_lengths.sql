SELECT check_name, line_no, length(checked)::INT AS text_length
FROM (
    SELECT 'name_blank' AS check_name, line_no, pay_card_name AS checked FROM taps WHERE replace(checked, ' ', '') = ''
    UNION ALL
    SELECT 'stop_empty', line_no, tap_in_stops FROM taps WHERE tap_in_stops = ''
    UNION ALL
    SELECT 'stop_name_length', line_no, tap_in_stops_name AS v FROM taps WHERE length(v) NOT BETWEEN 4 AND 60
    UNION ALL
    SELECT 'card_length', line_no, pay_card_id FROM taps WHERE length(pay_card_id) <> 16
)
