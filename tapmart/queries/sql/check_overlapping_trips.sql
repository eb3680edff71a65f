SELECT
    line_no,
    pay_card_id,
    tap_in_time,
    tap_out_time,
    lead(tap_in_time) OVER (PARTITION BY pay_card_id ORDER BY tap_in_time, tap_out_time, line_no) AS next_tap_in,
    (tap_in_time < tap_out_time) IS NOT true AS bad_range,
    next_tap_in IS NOT NULL AND (tap_out_time IS NULL OR tap_out_time > next_tap_in) AS overlaps_next
FROM taps
WHERE pay_card_id IS NOT NULL
QUALIFY bad_range OR overlaps_next
