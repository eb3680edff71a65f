WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0),
document_windows AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, start + width))))) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM document_windows JOIN item_windows USING (width, passage) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
