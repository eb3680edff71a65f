SELECT column_name, lower(spelling) AS lower_value, count(DISTINCT spelling) AS spellings
FROM (UNPIVOT taps ON pay_card_bank, corridor_name, tap_in_stops_name INTO NAME column_name VALUE spelling)
GROUP BY ALL
HAVING spellings > 1
