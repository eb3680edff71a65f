SELECT
    date_trunc('hour', loaded_at) AS load_hour,
    count(*) AS row_count,
    count(*) - count(corridor_id) AS no_corridor,
    count(*) - count(tap_in_time) AS no_time,
    count(*) - count(pay_amount) AS no_fare,
    count(*) FILTER (loaded_at - INTERVAL 6 HOUR > tap_in_time) AS late_rows,
    100 * no_time <= row_count AND 20 * no_fare <= row_count AS gate_passed
FROM taps
GROUP BY load_hour
