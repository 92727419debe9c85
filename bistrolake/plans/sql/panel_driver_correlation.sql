-- uses: gold_article_panel, period_drivers
WITH drivers AS (
    FROM period_drivers UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (venue_id, report_start, report_end, period_days, main_month))))
), centred AS (
    SELECT *, units_per_day + 0 * x AS y, round(x - avg(x) OVER article, 11) AS dx,
        round(y - avg(y) OVER article, 11) AS dy
    FROM gold_article_panel JOIN drivers USING (venue_id, report_start, report_end)
    WINDOW article AS (PARTITION BY venue_id, article_code, feature)
)
SELECT venue_id, feature, count(x) AS row_count, nullif(corr(x, y), 'NaN') AS pooled_correlation,
    nullif(corr(dx, dy), 'NaN') AS within_correlation
FROM centred
GROUP BY ALL
