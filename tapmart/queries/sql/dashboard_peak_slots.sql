-- uses: selector_slots
SELECT
    corridor_id,
    row_number() OVER (PARTITION BY corridor_id ORDER BY trip_count DESC, day_of_week, hour_of_day)::INT AS position,
    day_label,
    hour_of_day,
    trip_count,
    demand_index
FROM selector_slots
QUALIFY position <= 10
