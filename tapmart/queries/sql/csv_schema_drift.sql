WITH files AS (
    SELECT
        file_name,
        string_split(replace(lower(max(line_text) FILTER (is_header)), '_', ''), ',') AS names,
        count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines,
        [
            'transid', 'paycardid', 'paycardbank', 'paycardname', 'paycardsex', 'paycardbirthdate', 'corridorid',
            'corridorname', 'direction', 'tapinstops', 'tapinstopsname', 'tapinstopslat', 'tapinstopslon',
            'stopstartseq', 'tapintime', 'tapoutstops', 'tapoutstopsname', 'tapoutstopslat', 'tapoutstopslon',
            'stopendseq', 'tapouttime', 'payamount'
        ] AS expected
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header FROM tap_lines)
    GROUP BY file_name
)
SELECT
    file_name,
    len(names)::INT AS column_count,
    len([n FOR n IN expected IF NOT list_contains(names, n)])::INT AS missing_count,
    len([n FOR n IN names IF NOT list_contains(expected, n)])::INT AS extra_count,
    list_has_all(names, expected) AND list_has_all(expected, names) AS same_set,
    names = expected AS same_order,
    data_lines
FROM files
