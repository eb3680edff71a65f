-- uses: mart_stop_performance
WITH shown AS (
    SELECT
        row_number() OVER best_first AS stops_shown,
        stop_id AS last_stop_id,
        performance_score AS last_score,
        (sum(total_boardings) OVER best_first)::BIGINT AS boardings_shown,
        boardings_shown / sum(total_boardings) OVER () AS boarding_share,
        coalesce(sum(total_revenue) OVER best_first, 0) AS revenue_shown
    FROM mart_stop_performance
    WINDOW best_first AS (ORDER BY performance_score DESC NULLS LAST, stop_id, stop_name, lat, lon)
)
SELECT 50 * ceil(stops_shown / 50)::BIGINT AS top_n, *
FROM shown
WHERE stops_shown % 50 = 0 OR stops_shown = (SELECT count(*) FROM mart_stop_performance)
