SELECT *, count(*) AS n_records
FROM (
    SELECT 'transaction' AS check_name, trans_id, NULL AS pay_card_id, NULL AS tap_in_time
    FROM taps
    WHERE trans_id IS NOT NULL
    UNION ALL
    SELECT 'card_time', NULL, pay_card_id, tap_in_time
    FROM taps
    WHERE pay_card_id IS NOT NULL OR tap_in_time IS NOT NULL
    UNION ALL
    SELECT 'card_time_filled', NULL, pay_card_id, tap_in_time
    FROM taps
    WHERE pay_card_id IS NOT NULL AND tap_in_time IS NOT NULL
    UNION ALL
    SELECT 'transaction_card', trans_id, pay_card_id, NULL FROM taps
)
GROUP BY ALL
HAVING n_records > 1
