SELECT
    o_orderkey,
    year(d)::INT AS year_number,
    quarter(d)::INT AS quarter_of_year,
    month(d)::INT AS month_of_year,
    day(d)::INT AS day_of_month,
    dayofyear(d)::INT AS day_of_year,
    dayofweek(d)::INT + 1 AS day_of_week,
    isodow(d)::INT AS day_of_week_iso,
    strftime(d, '%A') AS day_name,
    strftime(d, '%a') AS day_name_short,
    strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_name_short,
    d + 1 - day_of_week AS week_start,
    d + 7 - day_of_week AS week_end,
    (day_of_year + 6) // 7 AS week_of_year,
    d + 1 - day_of_week_iso AS iso_week_start,
    d + 7 - day_of_week_iso AS iso_week_end,
    week(d)::INT AS iso_week_of_year
FROM (SELECT o_orderkey, o_orderdate::DATE AS d FROM orders)
