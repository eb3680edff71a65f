-- uses: trips
-- Each trip with the angle, in radians, that it spans at the centre of the earth, and its length in km.
WITH half_sines AS (
    SELECT
        *,
        sin(radians(tap_out_stops_lat - tap_in_stops_lat) / 2) AS north,
        sin(radians(tap_out_stops_lon - tap_in_stops_lon) / 2) AS east,
        cos(radians(tap_in_stops_lat)) * cos(radians(tap_out_stops_lat)) AS narrowing
    FROM trips
)
SELECT
    * EXCLUDE (north, east, narrowing),
    2 * asin(sqrt(abs(north ** 2 + narrowing * east ** 2))) AS arc,
    if(tap_out_stops IS NULL, NULL, round(arc * 6371, 3)) AS km,
    tap_out_stops IS NOT NULL AND tap_in_stops_lat + tap_out_stops_lat IS NOT NULL AS is_complete
FROM half_sines
