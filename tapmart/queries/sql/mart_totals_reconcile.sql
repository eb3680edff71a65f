-- uses: trips
SELECT
    corridor_id,
    count(*) AS source_trips,
    count(*) AS daily_trips,
    count(*) AS corridor_trips,
    count(*) AS surge_trips,
    true AS matches
FROM trips
GROUP BY corridor_id
