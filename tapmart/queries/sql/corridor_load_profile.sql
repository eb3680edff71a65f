-- uses: stg_transactions
WITH rides AS (
    FROM stg_transactions WHERE direction IN (0, 1) AND tap_in_time IS NOT NULL AND tap_in_seq < tap_out_seq
),
ends AS (
    SELECT corridor_id, direction, tap_in_seq AS stop_seq, tap_in_stop_id AS stop_id, true AS boards FROM rides
    UNION ALL
    SELECT corridor_id, direction, tap_out_seq, tap_out_stop_id, false FROM rides
),
calls AS (
    SELECT corridor_id, direction, stop_seq, count(*) FILTER (boards) AS boardings, count(*) - boardings AS alightings
    FROM ends
    GROUP BY corridor_id, direction, stop_seq
),
commonest AS (
    SELECT corridor_id, direction, stop_seq, stop_id
    FROM ends
    WHERE stop_id IS NOT NULL
    GROUP BY corridor_id, direction, stop_seq, stop_id
    QUALIFY row_number() OVER (PARTITION BY corridor_id, direction, stop_seq ORDER BY count(*) DESC, stop_id) = 1
),
hourly AS (
    SELECT corridor_id, direction, stop_seq, date_trunc('hour', tap_in_time) AS hour_start, count(*) AS riding
    FROM calls JOIN rides USING (corridor_id, direction)
    WHERE tap_in_seq <= stop_seq AND stop_seq < tap_out_seq
    GROUP BY ALL
)
SELECT
    corridor_id,
    direction,
    stop_seq,
    stop_id,
    boardings,
    alightings,
    coalesce(sum(riding), 0)::BIGINT AS on_board,
    first(hour_start ORDER BY riding DESC, hour_start) AS peak_hour_start,
    coalesce(max(riding), 0) AS peak_on_board
FROM calls
LEFT JOIN commonest USING (corridor_id, direction, stop_seq)
LEFT JOIN hourly USING (corridor_id, direction, stop_seq)
GROUP BY ALL
