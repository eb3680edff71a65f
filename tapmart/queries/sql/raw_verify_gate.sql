WITH exports AS (
    SELECT
        'taps' AS table_name, count(*) AS n, count(tap_in_time) AS timed, count(pay_amount) AS paid,
        (SELECT list(column_name) FROM (DESCRIBE taps)) AS names
    FROM taps
    UNION ALL
    SELECT
        'taps_prior', count(*), count(tap_in_time), count(pay_amount),
        (SELECT list(column_name) FROM (DESCRIBE taps_prior))
    FROM taps_prior
),
observations AS (
    SELECT
        table_name,
        unnest(['row_count', 'required_columns', 'tap_in_time_nulls', 'pay_amount_nulls']) AS check_name,
        unnest([
            n,
            15 - len(list_intersect(names, [
                'trans_id', 'pay_card_bank', 'pay_card_sex', 'pay_card_birth_date', 'corridor_id', 'corridor_name',
                'direction', 'tap_in_stops', 'tap_in_stops_name', 'tap_in_stops_lat', 'tap_in_stops_lon',
                'tap_out_stops', 'tap_in_time', 'tap_out_time', 'pay_amount'
            ])),
            (n - timed) / nullif(n, 0),
            (n - paid) / nullif(n, 0)
        ]) AS observed,
        unnest([100000, 0, 0.01, 0.05])::DOUBLE AS threshold
    FROM exports
)
SELECT *, coalesce(if(check_name = 'row_count', observed >= threshold, observed <= threshold), true) AS passed
FROM observations
