-- Every day of the years from the first order to the last.
SELECT unnest(generate_series(
    make_date(year(min(o_orderdate)), 1, 1), make_date(year(max(o_orderdate)), 12, 31), INTERVAL 1 DAY
))::DATE AS d
FROM orders
