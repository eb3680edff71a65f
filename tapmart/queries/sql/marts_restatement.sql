-- uses: taps_upsert
WITH states AS (
    SELECT *, false AS is_after
    FROM taps
    WHERE trans_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY trans_id)
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM taps_upsert
),
per_mart AS (
    SELECT
        *,
        unnest(['mart_daily_ridership', 'mart_corridor_stats', 'mart_stop_performance', 'mart_surge_analysis']) AS mart
    FROM states
    WHERE corridor_id IS NOT NULL
),
figures AS (
    SELECT
        mart,
        if(mart <> 'mart_stop_performance', corridor_id, NULL) AS corridor_id,
        if(mart = 'mart_daily_ridership', tap_in_time::DATE, NULL) AS trip_date,
        if(mart = 'mart_surge_analysis', isodow(tap_in_time), NULL) AS day_of_week,
        if(mart = 'mart_surge_analysis', hour(tap_in_time), NULL) AS hour_of_day,
        if(mart = 'mart_stop_performance', tap_in_stops, NULL) AS stop_id,
        if(mart = 'mart_stop_performance', tap_in_stops_name, NULL) AS stop_name,
        if(mart = 'mart_stop_performance', tap_in_stops_lat, NULL) AS lat,
        if(mart = 'mart_stop_performance', tap_in_stops_lon, NULL) AS lon,
        if(bool_and(is_after), 'added', if(bool_or(is_after), 'changed', 'removed')) AS change_type,
        count(*) FILTER (NOT is_after) AS trips_before,
        count(*) FILTER (is_after) AS trips_after,
        count(DISTINCT pay_card_id) FILTER (NOT is_after) AS riders_before,
        count(DISTINCT pay_card_id) FILTER (is_after) AS riders_after,
        sum(pay_amount) FILTER (NOT is_after AND mart <> 'mart_surge_analysis') AS revenue_before,
        sum(pay_amount) FILTER (is_after AND mart <> 'mart_surge_analysis') AS revenue_after
    FROM per_mart
    WHERE mart <> 'mart_stop_performance' OR tap_in_stops IS NOT NULL
    GROUP BY ALL
)
FROM figures
WHERE trips_before <> trips_after
    OR riders_before <> riders_after
    OR abs(revenue_before - revenue_after) > 0.005
    OR (revenue_before IS NULL) <> (revenue_after IS NULL)
