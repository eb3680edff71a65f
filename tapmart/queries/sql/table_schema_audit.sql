WITH layouts AS (
    SELECT
        'taps' AS table_name, list(lower(column_name)) AS names, list(column_type) AS types,
        (SELECT count(*) FROM taps) AS row_count
    FROM (DESCRIBE taps)
    UNION ALL
    SELECT 'taps_feed', list(lower(column_name)), list(column_type), (SELECT count(*) FROM taps_feed)
    FROM (DESCRIBE taps_feed)
    UNION ALL
    SELECT 'taps_mirror', list(lower(column_name)), list(column_type), (SELECT count(*) FROM taps_mirror)
    FROM (DESCRIBE taps_mirror)
    UNION ALL
    SELECT 'taps_prior', list(lower(column_name)), list(column_type), (SELECT count(*) FROM taps_prior)
    FROM (DESCRIBE taps_prior)
),
rules AS (
    SELECT
        t.table_name,
        t.row_count,
        t.names[1] = 'trans_id' AS id_first,
        list_has_all(t.names, ['corridor_id', 'tap_in_time', 'tap_out_time']) AS "contains",
        NOT list_contains(t.names, 'pay_card_name') AS no_holder_name,
        list_sort(t.names) = (SELECT list_sort(names) FROM layouts WHERE table_name = 'taps_mirror') AS same_set,
        t.names = (SELECT names FROM layouts WHERE table_name = 'taps_mirror') AS same_order,
        len(t.names) = 24 AS count_equal,
        len(t.names) BETWEEN 10 AND 24 AS count_between,
        len(t.names) = (SELECT len(names) FROM layouts WHERE table_name = 'taps') AS count_as_other,
        coalesce(t.types[list_position(t.names, 'pay_amount')] = 'DOUBLE', true) AS fare_type,
        coalesce(t.types[list_position(t.names, 'direction')] IN ('INTEGER', 'BIGINT'), true) AS direction_type
    FROM layouts t
)
SELECT table_name, rule_name, passed, row_count
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME rule_name VALUE passed)
