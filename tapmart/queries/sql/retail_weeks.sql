-- The weeks, with their 4-5-4 periods, of the fiscal years around the orders that close in January.
WITH years AS (
    SELECT unnest(generate_series(year(min(o_orderdate)) - 2, year(max(o_orderdate))))::INT AS number FROM orders
),
saturdays AS (
    SELECT number, make_date(number + 1, 1, 31) + shift::INT AS last_day
    FROM years, range(-3, 4) shifts (shift)
    WHERE dayname(last_day) = 'Saturday'
),
weeks AS (
    SELECT
        this.number AS fiscal_year_number,
        earlier.last_day + 1 AS fiscal_year_start_date,
        this.last_day AS fiscal_year_end_date,
        unnest(generate_series(1, (this.last_day - earlier.last_day) // 7))::INT AS fiscal_week_of_year
    FROM saturdays this JOIN saturdays earlier ON earlier.number = this.number - 1
),
periods AS (
    SELECT
        unnest(generate_series(1, 12))::INT AS fiscal_period_number,
        unnest([1, 5, 10, 14, 18, 23, 27, 31, 36, 40, 44, 49]) AS first_week
)
SELECT
    weeks.* EXCLUDE (fiscal_week_of_year),
    fiscal_year_start_date + 7 * (fiscal_week_of_year - 1) AS week_start_date,
    week_start_date + 6 AS week_end_date,
    fiscal_week_of_year,
    fiscal_period_number,
    fiscal_week_of_year - first_week + 1 AS fiscal_week_of_period,
    ceil(fiscal_period_number / 3)::INT AS fiscal_quarter_number,
    fiscal_period_number - 3 * (fiscal_quarter_number - 1) AS fiscal_period_of_quarter
FROM weeks ASOF JOIN periods ON fiscal_week_of_year >= first_week
