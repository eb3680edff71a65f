SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "raw_\0"
FROM (SELECT * EXCLUDE (pay_card_name, loaded_at) FROM taps)
