-- uses: gold_article_panel
WITH names AS (
    SELECT venue_id, article_code, first(article_name ORDER BY report_start, report_end, article_name) AS article_name,
        count(DISTINCT article_name) AS name_count
    FROM article_sales
    WHERE report_start <= report_end AND report_generated_on IS DISTINCT FROM report_end AND (amount > 0 OR units <= 0)
    GROUP BY ALL
), spans AS (
    SELECT venue_id, article_code, count(*) AS known_periods, min(report_start) AS first_period_start,
        max(report_end) + 1 AS next_period_start
    FROM gold_article_panel
    GROUP BY ALL
    HAVING known_periods >= 8
)
SELECT venue_id, article_code, article_name, name_count,
    row_number() OVER (PARTITION BY venue_id ORDER BY article_name, article_code) AS list_position,
    known_periods, first_period_start, next_period_start, next_period_start + 6 AS next_period_end
FROM spans JOIN names USING (venue_id, article_code)
