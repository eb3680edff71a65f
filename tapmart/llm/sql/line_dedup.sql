WITH split AS (
    SELECT doc_id, text, if(text <> '', string_split(text, chr(10)), []) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM numbered WHERE content <> ''),
windows AS (
    SELECT doc_id, number, lead(number, 2) OVER doc AS last_number,
           [content, lead(content) OVER doc, lead(content, 2) OVER doc] AS contents
    FROM filled WINDOW doc AS (PARTITION BY doc_id ORDER BY number) QUALIFY last_number IS NOT NULL),
repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1),
removed AS (
    SELECT doc_id, list_distinct(flatten(list(generate_series(number, last_number)))) AS numbers
    FROM repeats GROUP BY doc_id)
SELECT doc_id,
       if(numbers IS NULL, text, coalesce(array_to_string(
           [line FOR line, number IN lines IF NOT list_contains(numbers, number)], chr(10)), '')) AS text,
       len(lines) AS n_lines, coalesce(len(numbers), 0) AS n_removed_lines
FROM split LEFT JOIN removed USING (doc_id)
