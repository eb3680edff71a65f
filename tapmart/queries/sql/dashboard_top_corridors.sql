-- uses: trips
SELECT
    row_number() OVER (ORDER BY count(*) DESC, corridor_id)::INT AS position,
    corridor_id,
    count(*) AS total_trips,
    sum(pay_amount) AS total_revenue,
    position <= 10 AS in_top_ten
FROM trips
GROUP BY corridor_id
QUALIFY position <= 15
