WITH expectations (column_name, value_rank, expected) AS (
    VALUES
        ('pay_card_bank', 2, ['dki', 'bni']),
        ('pay_card_sex', 3, ['F', 'M']),
        ('corridor_id', 1, ['41']),
        ('pay_card_id', 1, ['0000000000000000'])
),
ranked AS (
    SELECT
        column_name,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, found_value NULLS LAST)::INT AS value_rank,
        found_value,
        count(*) AS row_count
    FROM taps UNPIVOT INCLUDE NULLS (
        found_value FOR column_name IN (pay_card_bank, pay_card_sex, corridor_id, pay_card_id)
    )
    GROUP BY column_name, found_value
)
SELECT ranked.*, found_value IS NULL OR list_contains(expected, found_value) AS passed
FROM ranked JOIN expectations USING (column_name, value_rank)
