WITH weeks AS (
    SELECT venue_id, article_code, report_start,
        (dense_rank() OVER (PARTITION BY venue_id ORDER BY report_start) - 1)::int AS period_index, sum(units) AS units
    FROM article_sales
    WHERE report_end - report_start = 6
    GROUP BY venue_id, article_code, report_start
), pairs AS (
    SELECT w.*, e.units AS earlier, w.period_index - e.period_index AS back
    FROM weeks w
    LEFT JOIN weeks e ON e.venue_id = w.venue_id AND e.article_code = w.article_code AND e.period_index < w.period_index
)
SELECT venue_id, article_code, report_start, period_index, units,
    max(earlier) FILTER (back = 1) AS lag_1, max(earlier) FILTER (back = 2) AS lag_2,
    max(earlier) FILTER (back = 4) AS lag_4, max(earlier) FILTER (back = 8) AS lag_8,
    count(*) FILTER (back <= 4) AS rolling_count_4, avg(earlier) FILTER (back <= 4) AS rolling_mean_4,
    count(*) FILTER (back <= 8) AS rolling_count_8, avg(earlier) FILTER (back <= 8) AS rolling_mean_8,
    count(earlier) AS prior_count, avg(earlier) AS expanding_mean
FROM pairs
GROUP BY ALL
