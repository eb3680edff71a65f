-- uses: order_calendar, retail_weeks
SELECT d AS date_day, retail_weeks.*
FROM order_calendar JOIN retail_weeks ON d BETWEEN week_start_date AND week_end_date
