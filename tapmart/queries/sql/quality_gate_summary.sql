-- uses: checks_staging, checks_enriched, checks_marts
WITH report AS (
    FROM checks_staging UNION ALL FROM checks_enriched UNION ALL FROM checks_marts
)
SELECT
    model,
    count(*) AS checks,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status = 'error') AS failed,
    sum(failures)::BIGINT AS failures,
    model NOT LIKE 'stg%' AND EXISTS (
        FROM report above
        WHERE above.status = 'error'
            AND above.model IN ('stg_transactions', 'stg_stops', 'int_trips_enriched')
            AND above.model <> report.model
    ) AS blocked
FROM report
GROUP BY model
