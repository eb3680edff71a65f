SELECT
    line_no,
    trans_id,
    unnest([
        'pay_card_bank', 'pay_card_sex', 'pay_card_birth_date', 'corridor_id', 'tap_in_stops', 'tap_out_stops'
    ]) AS field_name,
    unnest([
        pay_card_bank, pay_card_sex, pay_card_birth_date::VARCHAR, corridor_id, tap_in_stops, tap_out_stops
    ]) AS field_value
FROM taps
