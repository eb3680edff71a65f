-- uses: trips
SELECT
    corridor_id,
    pay_card_sex AS card_sex,
    CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age < 15 OR age > 80 THEN 'implausible'
        WHEN age < 25 THEN '15-24'
        WHEN age < 45 THEN '25-44'
        WHEN age < 65 THEN '45-64'
        ELSE '65-80'
    END AS age_band,
    count(*) AS trip_count,
    count(DISTINCT pay_card_id) AS unique_riders,
    count(*) / sum(count(*)) OVER (PARTITION BY corridor_id) AS trip_share
FROM (SELECT *, year(tap_in_time) - pay_card_birth_date AS age FROM trips)
GROUP BY corridor_id, card_sex, age_band
