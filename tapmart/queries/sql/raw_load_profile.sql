SELECT count(*) AS row_count, min(tap_in_time) AS first_tap_in, max(tap_in_time) AS last_tap_in
FROM taps
