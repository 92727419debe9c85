-- The demand panel with each venue's number of weeks.
-- uses: demand_panel_features
SELECT *, max(period_index) OVER (PARTITION BY venue_id) + 1 AS weeks FROM demand_panel_features
