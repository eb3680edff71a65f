-- uses: order_calendar
WITH saturdays AS (
    SELECT year(d)::INT - 1 AS number, d + shift::INT AS last_day
    FROM order_calendar, range(-3, 4) shifts (shift)
    WHERE month(d) = 12 AND day(d) = 31 AND dayname(d + shift::INT) = 'Saturday'
)
SELECT
    d AS date_day,
    this.number AS fiscal_year_number,
    earlier.last_day + 1 AS fiscal_year_start_date,
    this.last_day AS fiscal_year_end_date,
    d - dayofweek(d)::INT AS week_start_date,
    week_start_date + 6 AS week_end_date,
    ((week_end_date - earlier.last_day) // 7)::INT AS fiscal_week_of_year
FROM saturdays this
JOIN saturdays earlier ON earlier.number = this.number - 1
JOIN order_calendar ON d > earlier.last_day AND d <= this.last_day
