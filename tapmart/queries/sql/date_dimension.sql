-- uses: order_calendar
SELECT
    d AS date_day,
    d - 1 AS prior_date_day,
    d + 1 AS next_date_day,
    y AS prior_year_date_day,
    w AS prior_year_over_year_date_day,
    dayofweek(d)::INT + 1 AS day_of_week,
    isodow(d)::INT AS day_of_week_iso,
    strftime(d, '%A') AS day_of_week_name,
    strftime(d, '%a') AS day_of_week_name_short,
    day(d)::INT AS day_of_month,
    dayofyear(d)::INT AS day_of_year,
    d + 1 - day_of_week AS week_start_date,
    d + 7 - day_of_week AS week_end_date,
    w + 1 - day_of_week AS prior_year_week_start_date,
    w + 7 - day_of_week AS prior_year_week_end_date,
    (day_of_year + 6) // 7 AS week_of_year,
    d + 1 - day_of_week_iso AS iso_week_start_date,
    d + 7 - day_of_week_iso AS iso_week_end_date,
    w + 1 - day_of_week_iso AS prior_year_iso_week_start_date,
    w + 7 - day_of_week_iso AS prior_year_iso_week_end_date,
    week(d)::INT AS iso_week_of_year,
    (dayofyear(w)::INT + 6) // 7 AS prior_year_week_of_year,
    week(w)::INT AS prior_year_iso_week_of_year,
    month(d)::INT AS month_of_year,
    strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_name_short,
    make_date(year(d), month(d), 1) AS month_start_date,
    last_day(d) AS month_end_date,
    make_date(year(y), month(y), 1) AS prior_year_month_start_date,
    last_day(y) AS prior_year_month_end_date,
    quarter(d)::INT AS quarter_of_year,
    make_date(year(d), 3 * quarter(d) - 2, 1) AS quarter_start_date,
    last_day(make_date(year(d), 3 * quarter(d), 1)) AS quarter_end_date,
    year(d)::INT AS year_number,
    make_date(year(d), 1, 1) AS year_start_date,
    make_date(year(d), 12, 31) AS year_end_date
FROM (SELECT d, (d - INTERVAL 1 YEAR)::DATE AS y, d - 364 AS w FROM order_calendar)
