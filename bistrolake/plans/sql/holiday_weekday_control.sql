-- uses: gold_daily_master
SELECT venue_id, weekday,
    count(*) FILTER (is_holiday) AS holiday_days, avg(revenue) FILTER (is_holiday) AS holiday_mean,
    count(*) FILTER (NOT is_holiday) AS non_holiday_days, avg(revenue) FILTER (NOT is_holiday) AS non_holiday_mean,
    count(*) FILTER (has_event) AS event_days, avg(revenue) FILTER (has_event) AS event_mean,
    count(*) FILTER (NOT has_event) AS non_event_days, avg(revenue) FILTER (NOT has_event) AS non_event_mean
FROM gold_daily_master
GROUP BY ALL
