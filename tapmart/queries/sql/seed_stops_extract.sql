SELECT DISTINCT ON (tap_in_stops)
    tap_in_stops AS stop_id, tap_in_stops_name AS stop_name, tap_in_stops_lat AS lat, tap_in_stops_lon AS lon
FROM taps
WHERE COLUMNS('tap_in_stops.*') IS NOT NULL
ORDER BY tap_in_stops, line_no
