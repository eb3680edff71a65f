-- uses: trips
SELECT
    count(*) AS total_trips,
    coalesce(sum(pay_amount), 0) AS total_revenue,
    count(DISTINCT corridor_id) AS active_corridors,
    count(DISTINCT (corridor_id, trip_date, pay_card_id)) FILTER (pay_card_id IS NOT NULL) AS summed_daily_riders,
    count(DISTINCT pay_card_id) AS distinct_riders
FROM trips
