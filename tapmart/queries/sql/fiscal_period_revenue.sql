-- uses: retail_weeks
SELECT
    fiscal_year_number,
    fiscal_week_of_year,
    week_start_date,
    fiscal_quarter_number,
    fiscal_period_number,
    fiscal_period_of_quarter,
    fiscal_week_of_period,
    count(*) AS order_count,
    sum(o_totalprice) AS revenue
FROM orders JOIN retail_weeks ON o_orderdate::DATE BETWEEN week_start_date AND week_end_date
GROUP BY ALL
