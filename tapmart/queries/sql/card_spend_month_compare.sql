SELECT
    pay_card_id,
    current_spend,
    prior_spend,
    coalesce(current_spend, 0) + coalesce(prior_spend, 0) AS total_spend,
    coalesce(current_spend, 0) - coalesce(prior_spend, 0) AS spend_change,
    current_spend / nullif(prior_spend, 0) AS spend_ratio
FROM (SELECT pay_card_id, sum(pay_amount) AS current_spend FROM taps GROUP BY ALL)
FULL JOIN (SELECT pay_card_id, sum(pay_amount)::DOUBLE AS prior_spend FROM taps_prior GROUP BY ALL) USING (pay_card_id)
WHERE pay_card_id IS NOT NULL
