-- uses: trips
WITH boardings AS (
    SELECT
        tap_in_stops AS stop_id,
        tap_in_stops_name AS stop_name,
        tap_in_stops_lat AS lat,
        tap_in_stops_lon AS lon,
        count(line_no) AS total_boardings,
        sum(pay_amount) AS total_revenue,
        count(DISTINCT pay_card_id) AS unique_riders,
        count(DISTINCT corridor_id) AS corridors_served
    FROM trips
    WHERE tap_in_stops IS NOT NULL
    GROUP BY ALL
),
above_lowest AS (
    SELECT
        *,
        total_boardings - min(total_boardings) OVER () AS extra_boardings,
        coalesce(total_revenue, 0) - min(total_revenue) OVER () AS extra_revenue,
        max(total_revenue) OVER () - min(total_revenue) OVER () AS revenue_span
    FROM boardings
),
scaled AS (
    SELECT
        * EXCLUDE (extra_boardings, extra_revenue, revenue_span),
        100 * extra_boardings / nullif(max(extra_boardings) OVER (), 0) AS v,
        100 * extra_revenue / nullif(revenue_span, 0) AS r
    FROM above_lowest
)
SELECT
    * EXCLUDE (v, r),
    round(v, 2) AS volume_score,
    round(r, 2) AS revenue_score,
    round(v / 2 + r / 2, 2) AS performance_score
FROM scaled
