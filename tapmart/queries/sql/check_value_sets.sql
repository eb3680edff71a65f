SELECT check_name, found_value, count(*) AS row_count
FROM (
    SELECT 'bank_accepted' AS check_name, lower(pay_card_bank) AS found_value
    FROM taps
    WHERE found_value NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')
    UNION ALL
    SELECT 'bank_forbidden', lower(pay_card_bank) AS bank FROM taps WHERE bank IN ('test', 'unknown')
    UNION ALL
    SELECT 'sex_in_set', pay_card_sex FROM taps WHERE pay_card_sex IS NULL OR pay_card_sex NOT IN ('F', 'M')
    UNION ALL
    SELECT 'name_not_in_set', tap_in_stops_name FROM taps WHERE tap_in_stops_name IN ('N/A', 'UNKNOWN 99')
)
GROUP BY ALL
