-- uses: mart_daily_ridership, mart_corridor_stats, mart_stop_performance, mart_surge_analysis
WITH counts AS (
    SELECT
        'mart_daily_ridership' AS model,
        count(*) - count(COLUMNS(['trip_date', 'corridor_id', 'total_trips'])) AS "\0 not_null",
        count(*) FILTER (total_trips NOT BETWEEN 1 AND 10000) AS "total_trips range",
        count(*) FILTER (total_revenue NOT BETWEEN 0 AND 50000000) AS "total_revenue range"
    FROM mart_daily_ridership
    UNION ALL BY NAME
    SELECT
        'mart_corridor_stats' AS model,
        count(*) - count(COLUMNS(['corridor_id', 'total_trips'])) AS "\0 not_null",
        count(DISTINCT corridor_id) FILTER (copies > 1) AS "corridor_id unique",
        count(*) FILTER (total_trips NOT BETWEEN 1 AND 50000) AS "total_trips range",
        count(*) FILTER (completion_rate_pct NOT BETWEEN 0 AND 100) AS "completion_rate_pct range",
        count(*) FILTER (total_revenue < 0) AS "total_revenue custom"
    FROM (SELECT *, count(*) OVER (PARTITION BY corridor_id) AS copies FROM mart_corridor_stats)
    UNION ALL BY NAME
    SELECT
        'mart_stop_performance' AS model,
        count(*) - count(COLUMNS(['stop_id', 'total_boardings', 'performance_score'])) AS "\0 not_null",
        count(DISTINCT stop_id) FILTER (copies > 1) AS "stop_id unique",
        count(*) FILTER (total_boardings NOT BETWEEN 1 AND 100000) AS "total_boardings range",
        count(*) FILTER (performance_score NOT BETWEEN 0 AND 100) AS "performance_score range",
        count(*) FILTER (performance_score NOT BETWEEN 0 AND 100) AS "performance_score custom"
    FROM (SELECT *, count(*) OVER (PARTITION BY stop_id) AS copies FROM mart_stop_performance)
    UNION ALL BY NAME
    SELECT
        'mart_surge_analysis' AS model,
        count(*) - count(COLUMNS(['corridor_id', 'hour_of_day', 'day_of_week', 'demand_index'])) AS "\0 not_null",
        count(*) FILTER (hour_of_day NOT BETWEEN 0 AND 23) AS "hour_of_day range",
        count(*) FILTER (day_of_week NOT BETWEEN 1 AND 7) AS "day_of_week range",
        count(*) FILTER (demand_index NOT BETWEEN 0 AND 20) AS "demand_index range"
    FROM mart_surge_analysis
)
SELECT
    model,
    split_part(title, ' ', 1) AS column_name,
    split_part(title, ' ', 2) AS check_type,
    failures,
    if(failures = 0, 'pass', 'error') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model)) INTO NAME title VALUE failures)
