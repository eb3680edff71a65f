WITH a AS (
    SELECT trans_id, pay_card_bank, corridor_id, tap_in_stops, tap_in_time, round(pay_amount, 2) AS pay_amount
    FROM taps
),
b AS (
    SELECT trans_id, pay_card_bank, corridor_id, tap_in_stops, tap_in_time, round(pay_amount, 2) AS pay_amount
    FROM taps_mirror
)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
