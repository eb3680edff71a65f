WITH observed AS (
    SELECT 'bank' AS check_name, lower(pay_card_bank) AS set_value FROM taps
    UNION SELECT 'corridor', corridor_id FROM taps
),
expected AS (
    SELECT 'bank', unnest(['dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz', 'voucher'])
    UNION SELECT 'corridor', corridor_id FROM corridors
)
SELECT *, 'unexpected' AS problem FROM (FROM observed EXCEPT FROM expected)
UNION ALL
SELECT *, 'missing' FROM (FROM expected EXCEPT FROM observed)
