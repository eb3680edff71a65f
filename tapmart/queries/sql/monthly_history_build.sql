-- uses: raw_csv_load
WITH history AS (
    SELECT *, date_trunc('month', tap_in_time)::DATE AS month_start
    FROM (
        SELECT *, pay_card_sex IN ('P', 'F') AS is_female, pay_card_age AS age FROM taps_prior
        UNION ALL BY NAME
        SELECT *, pay_card_sex = 'F' AS is_female, year(tap_in_time) - pay_card_birth_date AS age
        FROM (FROM taps UNION ALL BY NAME FROM raw_csv_load)
    )
    WHERE corridor_id IS NOT NULL
),
sightings AS (SELECT DISTINCT pay_card_id AS card, corridor_id AS corridor, month_start AS seen FROM history),
marked AS (
    SELECT
        *,
        EXISTS (
            FROM sightings WHERE card = pay_card_id AND corridor = corridor_id AND seen + INTERVAL 1 MONTH = month_start
        ) AS is_returning,
        NOT EXISTS (FROM sightings WHERE card = pay_card_id AND seen < month_start) AS is_new
    FROM history
)
SELECT
    month_start,
    corridor_id,
    count(*) AS total_trips,
    count(*) FILTER (is_female) AS female_trips,
    sum(pay_amount) AS total_revenue,
    avg(age) AS avg_age,
    count(DISTINCT pay_card_id) AS unique_riders,
    if(month_start IS NULL, NULL, count(DISTINCT pay_card_id) FILTER (is_returning)) AS returning_riders,
    if(month_start IS NULL, NULL, count(DISTINCT pay_card_id) FILTER (is_new)) AS new_riders
FROM marked
GROUP BY month_start, corridor_id
