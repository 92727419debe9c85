-- uses: gold_article_panel
WITH scales AS (
    SELECT venue_id, article_code, avg(units_per_day) AS mean_pace, stddev_samp(units_per_day) AS std_pace,
        min(units_per_day) AS min_pace, max(units_per_day) AS max_pace, std_pace / nullif(mean_pace, 0) AS pace_cv,
        avg((units = 0)::int) AS zero_share, unnest(['fastest', 'slowest']) AS extreme
    FROM gold_article_panel
    GROUP BY venue_id, article_code
)
SELECT *, (row_number() OVER (
    PARTITION BY venue_id, extreme ORDER BY if(extreme = 'fastest', -1, 1) * round(mean_pace, 9), article_code
))::int AS extreme_rank
FROM scales
QUALIFY extreme_rank <= 5
