-- The taps that have a corridor, under their exported names, with the figures derived from their times.
SELECT
    *,
    tap_in_time::DATE AS trip_date,
    if(
        tap_out_stops IS NULL,
        NULL,
        (epoch(date_trunc('minute', tap_out_time)) - epoch(date_trunc('minute', tap_in_time))) / 60
    )::BIGINT AS minutes
FROM taps
WHERE corridor_id IS NOT NULL
