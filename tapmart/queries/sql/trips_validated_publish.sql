-- uses: trips
WITH judged AS (
    SELECT
        pay_amount,
        CASE
            WHEN corridor_id IS NULL THEN 'no_corridor'
            WHEN trans_id IS NULL THEN 'no_id'
            WHEN line_no > min(line_no) OVER (PARTITION BY trans_id) THEN 'duplicate'
            WHEN tap_in_time IS NULL THEN 'no_time'
            WHEN (
                lower(pay_card_bank) IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')
                AND pay_card_sex IN ('F', 'M')
                AND pay_card_birth_date BETWEEN 1920 AND 2020
            ) IS NOT true THEN 'bad_card'
            WHEN pay_amount NOT BETWEEN 0 AND 20000 THEN 'bad_fare'
            WHEN minutes NOT BETWEEN 0 AND 300 THEN 'bad_duration'
            ELSE 'published'
        END AS outcome
    FROM taps LEFT JOIN (SELECT line_no, minutes FROM trips) USING (line_no)
)
SELECT outcome, count(*) AS row_count, coalesce(sum(pay_amount), 0) AS revenue
FROM judged
GROUP BY outcome
