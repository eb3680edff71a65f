SELECT
    page_id,
    regexp_extract(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*')
        AS host,
    CASE
        WHEN contains(address, '/') THEN string_split(address[instr(address, '/') + 1:], '?')[1]
        WHEN contains(address, '?') THEN ''
        ELSE address
    END AS path,
    nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source
FROM (SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS address FROM pages)
