-- uses: trips
WITH listed AS (
    SELECT
        list_name,
        list_value,
        min(tap_in_time) AS first_seen,
        max(tap_in_time) AS last_seen,
        max(corridor_name) AS greatest_name
    FROM (
        SELECT
            unnest(['stop_names', 'corridors', 'cards', 'recent_stops']) AS list_name,
            unnest([tap_in_stops_name, corridor_id, pay_card_id, tap_in_stops]) AS list_value,
            tap_in_time,
            corridor_name
        FROM trips
    )
    GROUP BY ALL
)
SELECT
    list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY
            if(list_name = 'corridors', greatest_name, NULL) DESC NULLS LAST,
            if(list_name = 'cards', first_seen, NULL),
            if(list_name = 'recent_stops', last_seen, NULL) DESC NULLS LAST,
            list_value
    ) AS position,
    list_value,
    first_seen,
    last_seen
FROM listed
UNION ALL
SELECT 'banks', unnest(range(1, 7)), unnest(['dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz']), NULL, NULL
