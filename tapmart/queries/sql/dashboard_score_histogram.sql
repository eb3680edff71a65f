-- uses: mart_stop_performance
SELECT bin::INT AS bin, 4e0 * (bin - 1) AS bin_start, 4e0 * bin AS bin_end, count(stop_id) AS stop_count
FROM range(1, 26) bins (bin)
LEFT JOIN mart_stop_performance
    ON performance_score >= 4 * (bin - 1) AND (performance_score < 4 * bin OR bin = 25 AND performance_score = 100)
GROUP BY bins.bin
