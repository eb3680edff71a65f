SELECT
    line_no,
    md5(array_to_string([coalesce(f, '_surrogate_key_null_') FOR f IN fields], '-')) AS surrogate_key,
    md5(array_to_string([coalesce(f, '') FOR f IN fields], '-')) AS key_null_as_empty
FROM (
    SELECT
        line_no,
        [pay_card_id, corridor_id, tap_in_stops, tap_in_time::DATE::VARCHAR, pay_card_birth_date::VARCHAR] AS fields
    FROM taps
)
