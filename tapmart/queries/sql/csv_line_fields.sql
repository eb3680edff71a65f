-- Every non-empty data line of the archived files, with a map from header name to field and its fault, if any.
WITH split AS (
    SELECT
        *,
        line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS well_quoted,
        [
            nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM tap_lines
),
headers AS (
    SELECT file_name, line_text AS header, [replace(lower(f), '_', '') FOR f IN fields] AS names
    FROM split
    WHERE is_header
),
named AS (
    SELECT *, CASE WHEN len(fields) = len(names) THEN map(names, fields) END AS field
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
),
judged AS (
    SELECT *, [
        name FOR name IN [
            'pay_card_birth_date', 'direction', 'tap_in_stops_lat', 'tap_in_stops_lon', 'stop_start_seq',
            'tap_in_time', 'tap_out_stops_lat', 'tap_out_stops_lon', 'stop_end_seq', 'tap_out_time', 'pay_amount'
        ]
        IF field[replace(name, '_', '')] IS NOT NULL AND NOT CASE
            WHEN name LIKE '%time' THEN field[replace(name, '_', '')] IS NOT DISTINCT FROM
                strftime(try_strptime(field[replace(name, '_', '')], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            WHEN name LIKE '%date' THEN regexp_full_match(field['paycardbirthdate'], '[+-]?\d+')
                AND try_cast(field['paycardbirthdate'] AS INT) IS NOT NULL
            ELSE regexp_full_match(field[replace(name, '_', '')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        END
    ] AS unreadable
    FROM named
)
SELECT
    file_name,
    line_text,
    field,
    CASE
        WHEN line_text = header AND (NOT well_quoted OR len(unreadable) > 0) THEN 'repeated header'
        WHEN NOT well_quoted THEN 'broken quoting'
        WHEN field IS NULL THEN 'wrong field count'
        ELSE 'unreadable ' || unreadable[1]
    END AS reason
FROM judged
