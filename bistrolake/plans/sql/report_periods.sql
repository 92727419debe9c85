-- The distinct, well-ordered periods of the sales reports.
SELECT DISTINCT venue_id, report_start, report_end FROM article_sales WHERE report_start <= report_end
