-- uses: mart_corridor_stats
SELECT bin::INT AS bin, 5e0 * (bin - 1) AS bin_start, 5e0 * bin AS bin_end, count(corridor_id) AS corridor_count
FROM range(1, 21) bins (bin)
LEFT JOIN mart_corridor_stats
    ON completion_rate_pct >= 5 * (bin - 1) AND (completion_rate_pct < 5 * bin OR bin = 20)
GROUP BY bins.bin
