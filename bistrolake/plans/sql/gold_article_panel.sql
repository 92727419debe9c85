WITH sales AS (
    SELECT * FROM article_sales
    WHERE report_start <= report_end AND NOT (amount <= 0 AND units > 0)
        AND report_generated_on IS DISTINCT FROM report_end
), periods AS (
    SELECT *, count(*) OVER (PARTITION BY venue_id) AS periods
    FROM (SELECT DISTINCT venue_id, report_start, report_end FROM sales)
), articles AS (
    SELECT venue_id, article_code, count(DISTINCT (report_start, report_end)) AS present
    FROM sales
    GROUP BY ALL
    HAVING NOT bool_or(article_name ILIKE '%otros%' OR article_name ILIKE '%varios%')
), grid AS (
    SELECT venue_id, article_code, report_start, report_end, coalesce(sum(units), 0) AS units,
        coalesce(sum(amount), 0) AS amount, coalesce(sum(units), 0) / (report_end - report_start + 1) AS units_per_day,
        if(count(units) > 0, count(*) FILTER (department_name = 'SUGERENCIAS') > 0, NULL) AS suggested
    FROM articles JOIN periods USING (venue_id) LEFT JOIN sales USING (venue_id, article_code, report_start, report_end)
    WHERE 10 * present >= 9 * periods
    GROUP BY venue_id, article_code, report_start, report_end
), remembered AS (
    SELECT *,
        coalesce(last(suggested IGNORE NULLS) OVER history,
            first(suggested IGNORE NULLS) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
                AS is_suggested,
        list_reverse(list(units_per_day) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS past
    FROM grid
    WINDOW history AS (PARTITION BY venue_id, article_code ORDER BY report_start, report_end)
)
SELECT * EXCLUDE (suggested, past), past[1] AS lag_1,
    list_sum([pace / 2 ** back FOR pace, back IN past]) / list_sum([1 / 2 ** back FOR pace, back IN past]) AS ewma_3
FROM remembered
