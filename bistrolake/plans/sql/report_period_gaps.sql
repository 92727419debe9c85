SELECT venue_id, report_start, report_end, (row_number() OVER in_time - 1)::int AS period_index,
    (report_end - report_start + 1)::int AS period_days, count(*) AS row_count,
    count(DISTINCT article_code) AS article_count, sum(units) AS units, sum(amount) AS amount,
    greatest(report_start - lag(report_end) OVER in_time - 1, 0)::int AS gap_days,
    if(gap_days > 0, report_start - gap_days, NULL) AS gap_from, if(gap_days > 0, report_start - 1, NULL) AS gap_to
FROM article_sales
WHERE report_start IS NOT NULL AND report_end IS NOT NULL
GROUP BY venue_id, report_start, report_end
WINDOW in_time AS (PARTITION BY venue_id ORDER BY report_start, report_end)
