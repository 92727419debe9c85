WITH sales AS (
    SELECT *, dense_rank() OVER (PARTITION BY venue_id ORDER BY report_start DESC) - 1 AS weeks_ago,
        max(report_end) OVER (PARTITION BY venue_id) AS last_end
    FROM article_sales
    WHERE report_end - report_start = 6
)
SELECT venue_id, article_code, last(article_name ORDER BY report_start, article_name) AS article_name,
    count(DISTINCT report_start) AS observed_weeks, min(weeks_ago)::int AS weeks_since_seen,
    greatest(sum(units) / observed_weeks, 0) AS predicted_units,
    round_even(predicted_units, 0)::bigint AS rounded_units,
    (row_number() OVER (PARTITION BY venue_id ORDER BY predicted_units DESC, article_code))::int AS forecast_rank,
    last_end + 1 AS forecast_start, last_end + 7 AS forecast_end
FROM sales
GROUP BY venue_id, article_code, last_end
HAVING min(weeks_ago) < 4
