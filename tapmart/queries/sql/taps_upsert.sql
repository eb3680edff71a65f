SELECT
    * EXCLUDE (line_no, loaded_at, delivery_no, sent_epoch),
    CASE
        WHEN delivery_no IS NULL THEN 'kept'
        WHEN count(line_no) OVER (PARTITION BY trans_id) > 0 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (FROM taps UNION ALL BY NAME FROM taps_feed)
WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id ORDER BY revision DESC NULLS LAST, delivery_no DESC NULLS LAST, line_no DESC
) = 1
