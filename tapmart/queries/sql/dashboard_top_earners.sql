-- uses: trips
SELECT
    row_number() OVER (ORDER BY sum(pay_amount) DESC NULLS LAST, corridor_id)::INT AS position,
    corridor_id,
    count(*) AS total_trips,
    sum(pay_amount) AS total_revenue
FROM trips
GROUP BY corridor_id
QUALIFY position <= 15
