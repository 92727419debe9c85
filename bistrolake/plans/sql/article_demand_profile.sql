-- uses: demand_weeks
SELECT venue_id, article_code, count(*) AS observed_weeks, count(*) FILTER (units > 0) AS positive_weeks,
    sum(units) AS total_units, avg(units) AS mean_units, median(units) AS median_units, stddev_samp(units) AS std_units,
    min(report_start) AS first_week, max(report_start) AS last_week, count(*) / max(weeks) AS coverage,
    max(weeks) - 1 - max(period_index) AS weeks_since_seen, positive_weeks >= 8 AND total_units >= 20 AS is_core
FROM demand_weeks
GROUP BY venue_id, article_code
