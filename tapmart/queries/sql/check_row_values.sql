SELECT 'card_missing' AS check_name, line_no, NULL::DOUBLE AS observed FROM taps WHERE pay_card_id IS NULL
UNION ALL
SELECT 'stray_exit_time', line_no, NULL FROM taps WHERE tap_out_stops IS NULL AND tap_out_time IS NOT NULL
UNION ALL
SELECT 'fare_range', line_no, pay_amount FROM taps WHERE pay_amount < 0 OR pay_amount > 20000
UNION ALL
SELECT 'birth_range', line_no, pay_card_birth_date FROM taps WHERE pay_card_birth_date NOT BETWEEN 1921 AND 2019
UNION ALL
SELECT 'hops_range', line_no, stop_end_seq - stop_start_seq AS hops FROM taps WHERE hops < 1 OR hops > 30
