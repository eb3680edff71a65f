-- uses: trips
SELECT
    pay_card_id AS card_id,
    count(*) AS total_trips,
    count(DISTINCT trip_date) AS active_days,
    count(DISTINCT corridor_id) AS corridors_used,
    min(tap_in_time) AS first_tap_in,
    max(tap_in_time) AS last_tap_in,
    sum(pay_amount) AS total_spend,
    first(corridor_id ORDER BY uses DESC, corridor_id) AS main_corridor_id
FROM (SELECT *, count(*) OVER (PARTITION BY pay_card_id, corridor_id) AS uses FROM trips)
WHERE pay_card_id IS NOT NULL
GROUP BY pay_card_id
