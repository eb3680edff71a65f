-- uses: trips
SELECT
    corridor_id,
    unnest(['riders', 'rider_share', 'directions', 'stops', 'banks', 'fares']) AS metric,
    unnest([riders, rider_share, directions, stops, banks, fares]) AS observed,
    unnest([
        riders BETWEEN 10 AND 100000, rider_share BETWEEN 0.05 AND 0.9, directions = 2, stops > 5, banks < 7, fares <> 1
    ]) IS NOT false AS passed
FROM (
    SELECT
        corridor_id,
        count(DISTINCT pay_card_id) AS riders,
        riders / nullif(count(pay_card_id), 0) AS rider_share,
        count(DISTINCT direction) AS directions,
        count(DISTINCT tap_in_stops) AS stops,
        count(DISTINCT lower(pay_card_bank)) AS banks,
        count(DISTINCT pay_amount) AS fares
    FROM trips
    GROUP BY corridor_id
)
