-- uses: gold_article_panel
WITH features AS (
    SELECT venue_id, article_code, units_per_day, lag_1, ewma_3, lag(units_per_day, 2) OVER history AS lag_2,
        (lag_1 + lag_2 + lag(units_per_day, 3) OVER history) / 3 AS mean_3
    FROM gold_article_panel
    WINDOW history AS (PARTITION BY venue_id, article_code ORDER BY report_start, report_end)
), centred AS (
    SELECT *, units_per_day + 0 * x AS y, round(x - avg(x) OVER article, 11) AS dx,
        round(y - avg(y) OVER article, 11) AS dy
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (lag_1, lag_2, mean_3, ewma_3))
    WINDOW article AS (PARTITION BY venue_id, article_code, feature)
)
SELECT venue_id, feature, count(x) AS row_count, nullif(corr(x, y), 'NaN') AS pooled_correlation,
    nullif(corr(dx, dy), 'NaN') AS within_correlation
FROM centred
GROUP BY ALL
