WITH deliveries AS (SELECT DISTINCT * FROM taps_feed WHERE trans_id IS NOT NULL)
SELECT 'load_order' AS check_name, line_no AS row_no, lag(line_no) OVER w AS previous_row_no
FROM taps
WINDOW w AS (ORDER BY line_no)
QUALIFY loaded_at < lag(loaded_at) OVER w
UNION ALL
SELECT 'card_time', line_no, lag(line_no) OVER card
FROM taps
WHERE pay_card_id IS NOT NULL
WINDOW card AS (PARTITION BY pay_card_id ORDER BY line_no)
QUALIFY tap_in_time <= lag(tap_in_time) OVER card
UNION ALL
SELECT 'revision_step', delivery_no, lag(delivery_no) OVER revisions
FROM deliveries
WINDOW revisions AS (PARTITION BY trans_id ORDER BY delivery_no)
QUALIFY revision::BIGINT - lag(revision) OVER revisions <> 1
UNION ALL
SELECT 'fare_falls', delivery_no, lag(delivery_no) OVER fares
FROM deliveries
WINDOW fares AS (PARTITION BY trans_id ORDER BY delivery_no)
QUALIFY pay_amount > lag(pay_amount) OVER fares
