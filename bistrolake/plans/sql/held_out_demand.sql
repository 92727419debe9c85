-- The last six weeks of each venue with their forecast, the article's mean so far.
-- uses: demand_weeks
SELECT *,
    greatest(coalesce(expanding_mean, median(units) FILTER (period_index < weeks - 6) OVER (PARTITION BY venue_id)), 0)
        AS predicted
FROM demand_weeks
QUALIFY weeks >= 7 AND period_index >= weeks - 6
