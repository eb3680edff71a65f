-- uses: trips
SELECT
    corridor_id,
    column_name,
    filled_rows,
    filled_rows / n AS filled_share,
    filled_rows > 0 AS has_any,
    100 * filled_rows >= 95 * n AS share_ok
FROM (
    UNPIVOT (
        SELECT
            corridor_id,
            count(*) AS n,
            count(COLUMNS(['corridor_name', 'tap_in_stops', 'tap_out_stops', 'pay_amount']))
        FROM trips
        GROUP BY corridor_id
    )
    ON COLUMNS(* EXCLUDE (corridor_id, n)) INTO NAME column_name VALUE filled_rows
)
