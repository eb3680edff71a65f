-- uses: stg_transactions
WITH counts AS (
    SELECT
        'stg_transactions' AS model,
        count(*) - count(COLUMNS([
            'transaction_id', 'card_bank', 'card_sex', 'birth_year', 'age_years', 'corridor_id', 'direction',
            'tap_in_stop_id', 'tap_in_time', 'has_tap_out'
        ])) AS "\0 not_null",
        (
            SELECT count(transaction_id)
            FROM (SELECT transaction_id FROM stg_transactions GROUP BY ALL HAVING count(*) > 1)
        ) AS "transaction_id unique",
        count(*) FILTER (birth_year NOT BETWEEN 1920 AND 2020) AS "birth_year range",
        count(*) FILTER (age_years NOT BETWEEN 3 AND 103) AS "age_years range",
        count(*) FILTER (pay_amount NOT BETWEEN 0 AND 20000) AS "pay_amount range",
        count(DISTINCT card_bank) FILTER (card_bank NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz'))
            AS "card_bank accepted_values",
        count(DISTINCT card_sex) FILTER (card_sex NOT IN ('F', 'M')) AS "card_sex accepted_values",
        count(DISTINCT direction) FILTER (direction NOT IN (0, 1)) AS "direction accepted_values"
    FROM stg_transactions
    UNION ALL BY NAME
    SELECT
        'stg_stops' AS model,
        count(*) - count(COLUMNS(*)) AS "\0 not_null",
        (SELECT count(stop_id) FROM (SELECT stop_id FROM stops GROUP BY ALL HAVING count(*) > 1)) AS "stop_id unique",
        count(*) FILTER (lat NOT BETWEEN -8 AND -5) AS "lat range",
        count(*) FILTER (lon NOT BETWEEN 106 AND 107.5) AS "lon range"
    FROM stops
    UNION ALL BY NAME
    SELECT
        'stg_corridors' AS model,
        count(*) - count(COLUMNS(*)) AS "\0 not_null",
        (
            SELECT count(corridor_id) FROM (SELECT corridor_id FROM corridors GROUP BY ALL HAVING count(*) > 1)
        ) AS "corridor_id unique"
    FROM corridors
)
SELECT
    model,
    split_part(title, ' ', 1) AS column_name,
    split_part(title, ' ', 2) AS check_type,
    failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN column_name = 'tap_in_stop_id' THEN 'warn' ELSE 'error' END AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model)) INTO NAME title VALUE failures)
