-- uses: trips
WITH consecutive AS (
    SELECT
        pay_card_id,
        corridor_id AS from_corridor_id,
        lead(corridor_id) OVER card AS to_corridor_id,
        (epoch_us(lead(tap_in_time) OVER card) - epoch_us(tap_out_time)) / 60e6 AS wait_min
    FROM trips
    WHERE pay_card_id IS NOT NULL AND tap_in_time IS NOT NULL
    WINDOW card AS (PARTITION BY pay_card_id ORDER BY tap_in_time, line_no)
)
SELECT
    from_corridor_id,
    to_corridor_id,
    count(*) AS transfers,
    count(DISTINCT pay_card_id) AS unique_riders,
    avg(wait_min) AS avg_wait_min
FROM consecutive
WHERE from_corridor_id <> to_corridor_id AND wait_min BETWEEN 0 AND 30
GROUP BY ALL
