SELECT
    delivery_no,
    make_timestamp(if(sent_epoch BETWEEN 0 AND 4102444800, sent_epoch, NULL) * 1000000) AS sent_utc,
    sent_utc + INTERVAL 7 HOUR AS sent_local,
    timezone('America/Los_Angeles', timezone('UTC', sent_utc)) AS sent_pacific,
    epoch(date_trunc('second', tap_in_time))::BIGINT - 7 * 3600 AS tap_in_epoch,
    (tap_in_time::DATE + (hour(tap_in_time) >= 12)::INT)::TIMESTAMP AS nearest_midnight
FROM taps_feed
