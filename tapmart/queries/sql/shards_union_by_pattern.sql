SELECT * EXCLUDE (pay_card_name) REPLACE (revision::BIGINT AS revision)
FROM (
    SELECT 'taps' AS source_table, * FROM taps
    UNION ALL BY NAME SELECT 'taps_feed' AS source_table, * FROM taps_feed
    UNION ALL BY NAME SELECT 'taps_prior' AS source_table, * FROM taps_prior
)
WHERE corridor_id IS NOT NULL
