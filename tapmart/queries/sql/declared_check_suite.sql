-- uses: trips
WITH results (check_no, check_name, table_name, column_name, check_type, severity, failures) AS (
    SELECT 1, 'trips_have_an_id', 'taps', 'trans_id', 'not_null', 'error', count(*)
    FROM trips WHERE trans_id IS NULL
    UNION ALL
    SELECT 2, 'transaction_ids_are_well_formed', 'taps', 'trans_id', 'regex', 'warn', count(*)
    FROM taps WHERE NOT regexp_full_match(trans_id, '[A-Z0-9]{12}')
    UNION ALL
    SELECT 3, 'fares_are_in_tariff', 'taps', 'pay_amount', 'range', 'error', count(*)
    FROM taps WHERE pay_amount NOT BETWEEN 0 AND 20000
    UNION ALL
    SELECT 4, 'exits_follow_entries', 'taps', 'tap_out_time', 'greater_than', 'error', count(tap_out_stops)
    FROM taps WHERE tap_out_time <= tap_in_time
    UNION ALL
    SELECT 5, 'banks_are_known', 'taps', 'lower(pay_card_bank)', 'accepted_values', 'warn', count(*)
    FROM (SELECT DISTINCT lower(pay_card_bank) AS bank FROM taps)
    WHERE bank NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')
    UNION ALL
    SELECT 6, 'cards_tap_once_at_a_time', 'taps', NULL, 'unique_combination', 'warn', count(*)
    FROM (SELECT pay_card_id, tap_in_time FROM taps GROUP BY ALL HAVING count(*) > 1)
    WHERE pay_card_id IS NOT NULL AND tap_in_time IS NOT NULL
    UNION ALL
    SELECT 7, 'corridor_mean_fare_is_usual', 'taps', 'pay_amount', 'mean', 'warn', count(*)
    FROM (SELECT corridor_id FROM trips GROUP BY ALL HAVING avg(pay_amount) NOT BETWEEN 0 AND 10000)
    UNION ALL
    SELECT 8, 'corridors_report_exits', 'taps', 'tap_out_stops', 'filled_share', 'error', count(*)
    FROM (SELECT corridor_id FROM trips GROUP BY ALL HAVING 10 * count(tap_out_stops) < 8 * count(*))
    UNION ALL
    SELECT 9, 'corridors_are_listed', 'taps', 'corridor_id', 'relationship', 'error', count(*)
    FROM trips ANTI JOIN corridors USING (corridor_id)
    UNION ALL
    SELECT 10, 'export_reaches_month_end', 'taps', 'tap_in_time', 'fresh', 'error', (count(*) = 0)::BIGINT
    FROM taps WHERE tap_in_time BETWEEN TIMESTAMP '2023-04-30' AND TIMESTAMP '2023-05-01'
    UNION ALL
    SELECT 11, 'mirror_revenue_agrees', 'taps_mirror', NULL, 'same_aggregate', 'error', count(corridor_id)
    FROM (SELECT corridor_id, sum(pay_amount) AS mirrored FROM taps_mirror GROUP BY ALL)
    LEFT JOIN (SELECT corridor_id, sum(pay_amount) AS exported FROM trips GROUP BY ALL) USING (corridor_id)
    WHERE mirrored > 0 AND abs(mirrored - coalesce(exported, 0)) / mirrored > 0.05
    UNION ALL
    SELECT 12, 'mirror_holds_no_personal_data', 'taps_mirror', NULL, 'lacks_columns', 'error', least(count(*), 1)
    FROM (DESCRIBE taps_mirror) WHERE column_name IN ('pay_card_id', 'pay_card_name')
    UNION ALL
    SELECT 13, 'stops_are_named', 'stops', 'stop_name', 'not_blank', 'error', count(*)
    FROM stops WHERE replace(stop_name, ' ', '') = ''
    UNION ALL
    SELECT 14, 'stops_lie_in_the_region', 'stops', NULL, 'custom', 'warn', count(*)
    FROM stops WHERE lat NOT BETWEEN -8 AND -5 OR lon NOT BETWEEN 106 AND 107.5
    UNION ALL
    SELECT 15, 'corridor_list_is_complete', 'corridors', NULL, 'row_count', 'error', (count(*) < 200)::BIGINT
    FROM corridors
)
SELECT *, if(failures > if(check_name = 'fares_are_in_tariff', 10, 0), severity, 'pass') AS status
FROM results
