WITH faults AS (
    SELECT
        line_no,
        trans_id,
        tap_out_time <= tap_in_time AS exit_after_entry,
        stop_end_seq < stop_start_seq AS sequence_forward,
        tap_in_time::DATE <> tap_out_time::DATE AS same_day,
        epoch_us(loaded_at) - epoch_us(tap_in_time) NOT BETWEEN 0 AND 86400000000 AS loaded_in_time,
        pay_card_sex NOT IN ('F', 'M') OR direction NOT IN (0, 1) AS allowed_pair,
        (tap_in_stops IS NULL) <> (tap_out_stops IS NULL) OR tap_in_stops = tap_out_stops AS stops_differ
    FROM taps
)
SELECT check_name, line_no, trans_id
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (line_no, trans_id)) INTO NAME check_name VALUE failed)
WHERE failed
