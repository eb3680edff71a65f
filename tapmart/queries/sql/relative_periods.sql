WITH dated AS (
    SELECT
        o_orderkey,
        o_orderdate,
        o_orderdate::DATE AS d,
        CASE strftime(d, '%Y-%m') WHEN '1997-12' THEN 'last' WHEN '1998-01' THEN 'this' WHEN '1998-02' THEN 'next' END
            AS month_tag
    FROM orders
)
SELECT
    o_orderkey,
    d - 1 AS day_before,
    d + 1 AS day_after,
    d + 7 AS week_later,
    CASE yearweek(d) WHEN 199752 THEN 'last' WHEN 199801 THEN 'this' WHEN 199802 THEN 'next' END AS week_tag,
    month_tag,
    if(month_tag IS NULL, NULL, date_trunc('month', d))::DATE AS tagged_month_start,
    month(tagged_month_start)::INT AS tagged_month_number,
    strftime(tagged_month_start, '%b') AS tagged_month_name,
    (DATE '1998-01-01' - d) * 24 + 9 - hour(o_orderdate) AS age_hours,
    DATE '1998-01-01' - d AS age_days,
    date_diff('month', d, DATE '1998-01-01') AS age_months
FROM dated
