WITH sales AS (
    SELECT * FROM article_sales WHERE report_start IS NOT NULL AND department_code IS NOT NULL
), grid AS (
    SELECT venue_id, report_start, department_code, coalesce(sum(round(100 * amount)), 0) AS cents,
        count(DISTINCT article_code) AS article_count
    FROM (SELECT DISTINCT venue_id, report_start FROM sales)
    JOIN (SELECT DISTINCT venue_id, department_code FROM sales) USING (venue_id)
    LEFT JOIN sales USING (venue_id, report_start, department_code)
    GROUP BY ALL
)
SELECT venue_id, report_start, department_code, cents / 100 AS amount, article_count,
    100 * cents / nullif(sum(cents) OVER (PARTITION BY venue_id, report_start), 0) AS share_pct,
    if(count(*) OVER month = 4, avg(cents) OVER month / 100, NULL) AS centered_mean_4
FROM grid
WINDOW month AS (PARTITION BY venue_id, department_code ORDER BY report_start ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
