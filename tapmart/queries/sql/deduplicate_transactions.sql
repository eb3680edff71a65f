SELECT * FROM taps
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, line_no DESC) = 1
