-- uses: trips
WITH wide AS (
    PIVOT (SELECT corridor_id, lower(pay_card_bank) AS bank, pay_amount FROM trips)
    ON bank IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')
    USING count(*) AS trips, sum(pay_amount) AS revenue
    GROUP BY corridor_id
)
SELECT corridor_id, COLUMNS('(.*)_trips') AS "trips_\1", coalesce(COLUMNS('(.*)_revenue'), 0) AS "revenue_\1"
FROM wide
