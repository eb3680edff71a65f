SELECT check_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'boarding_stop' AS check_name, tap_in_stops AS missing_key
    FROM taps ANTI JOIN (FROM stops WHERE lat IS NOT NULL AND lon IS NOT NULL) ON tap_in_stops = stop_id
    WHERE corridor_id IS NOT NULL
    UNION ALL
    SELECT 'exit_stop', tap_out_stops FROM taps ANTI JOIN stops ON tap_out_stops = stop_id
    UNION ALL
    SELECT 'corridor', corridor_id FROM taps ANTI JOIN corridors USING (corridor_id)
    UNION ALL
    SELECT 'corrected_transaction', trans_id FROM taps_feed ANTI JOIN taps USING (trans_id) WHERE revision > 1
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
