-- uses: csv_line_fields
SELECT file_name, line_text, reason, count(*) AS copies
FROM csv_line_fields
WHERE reason IS NOT NULL
GROUP BY ALL
