-- uses: trips
WITH openings AS (
    SELECT
        *,
        tap_in_time - INTERVAL 90 MINUTE > lag(tap_in_time) OVER (PARTITION BY pay_card_id ORDER BY tap_in_time)
            AS opens
    FROM trips
    WHERE pay_card_id IS NOT NULL AND tap_in_time IS NOT NULL
)
SELECT
    pay_card_id AS card_id,
    min(tap_in_time) AS first_tap_in,
    max(tap_in_time) AS last_tap_in,
    count(*) AS legs,
    coalesce(sum(pay_amount), 0) AS total_fare
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pay_card_id ORDER BY tap_in_time) AS journey FROM openings)
GROUP BY pay_card_id, journey
