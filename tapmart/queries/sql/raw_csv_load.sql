-- uses: csv_line_fields
SELECT
    file_name,
    field['transid'] AS trans_id,
    field['paycardid'] AS pay_card_id,
    field['paycardbank'] AS pay_card_bank,
    field['paycardname'] AS pay_card_name,
    field['paycardsex'] AS pay_card_sex,
    try_cast(field['paycardbirthdate'] AS INT) AS pay_card_birth_date,
    field['corridorid'] AS corridor_id,
    field['corridorname'] AS corridor_name,
    try_cast(field['direction'] AS DOUBLE) AS direction,
    field['tapinstops'] AS tap_in_stops,
    field['tapinstopsname'] AS tap_in_stops_name,
    try_cast(field['tapinstopslat'] AS DOUBLE) AS tap_in_stops_lat,
    try_cast(field['tapinstopslon'] AS DOUBLE) AS tap_in_stops_lon,
    try_cast(field['stopstartseq'] AS DOUBLE) AS stop_start_seq,
    try_cast(field['tapintime'] AS TIMESTAMP) AS tap_in_time,
    field['tapoutstops'] AS tap_out_stops,
    field['tapoutstopsname'] AS tap_out_stops_name,
    try_cast(field['tapoutstopslat'] AS DOUBLE) AS tap_out_stops_lat,
    try_cast(field['tapoutstopslon'] AS DOUBLE) AS tap_out_stops_lon,
    try_cast(field['stopendseq'] AS DOUBLE) AS stop_end_seq,
    try_cast(field['tapouttime'] AS TIMESTAMP) AS tap_out_time,
    try_cast(field['payamount'] AS DOUBLE) AS pay_amount
FROM csv_line_fields
WHERE reason IS NULL
