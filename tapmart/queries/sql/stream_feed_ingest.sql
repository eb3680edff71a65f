SELECT DISTINCT
    delivery_no,
    trans_id AS transaction_id,
    revision,
    pay_card_id AS card_id,
    lower(pay_card_bank) AS card_bank,
    corridor_id,
    tap_in_time::DATE AS trip_date,
    pay_amount,
    tap_out_stops IS NOT NULL AS has_tap_out
FROM taps_feed
WHERE corridor_id IS NOT NULL
