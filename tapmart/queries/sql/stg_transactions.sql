-- uses: trips
SELECT
    line_no,
    trans_id AS transaction_id,
    pay_card_id AS card_id,
    lower(pay_card_bank) AS card_bank,
    pay_card_sex AS card_sex,
    pay_card_birth_date AS birth_year,
    try_cast(2023::BIGINT - pay_card_birth_date AS INT) AS age_years,
    corridor_id,
    corridor_name,
    try_cast(direction AS INT) AS direction,
    tap_in_stops AS tap_in_stop_id,
    tap_in_stops_name AS tap_in_stop_name,
    tap_in_stops_lat AS tap_in_lat,
    tap_in_stops_lon AS tap_in_lon,
    try_cast(stop_start_seq AS INT) AS tap_in_seq,
    tap_in_time,
    tap_out_stops AS tap_out_stop_id,
    tap_out_stops_name AS tap_out_stop_name,
    tap_out_stops_lat AS tap_out_lat,
    tap_out_stops_lon AS tap_out_lon,
    try_cast(stop_end_seq AS INT) AS tap_out_seq,
    tap_out_time,
    pay_amount,
    tap_out_stops IS NOT NULL AS has_tap_out
FROM trips
