-- uses: report_periods, gold_daily_master
WITH days AS (
    SELECT p.*, g.* EXCLUDE (venue_id), month(service_date)::int AS month_no,
        count(service_date) OVER (PARTITION BY p.venue_id, report_start, report_end, month(service_date)) AS month_days
    FROM report_periods p
    LEFT JOIN gold_daily_master g ON g.venue_id = p.venue_id AND service_date BETWEEN report_start AND report_end
)
SELECT venue_id, report_start, report_end, (report_end - report_start + 1)::int AS period_days,
    count(service_date) AS covered_days, first(month_no ORDER BY month_days DESC, month_no) AS main_month,
    count(*) FILTER (is_weekend) AS weekend_days, count(*) FILTER (is_holiday) AS holiday_days,
    count(*) FILTER (has_event) AS event_days, sum(event_intensity)::bigint AS event_intensity,
    sum(guests_completed)::bigint AS guests_completed, sum(precipitation_mm) AS precipitation_mm,
    sum(sunshine_duration_h) AS sunshine_duration_h, avg(temperature_mean) AS temperature_mean,
    avg(no_show_rate) AS no_show_rate, avg(cancellation_rate) AS cancellation_rate,
    max(wind_speed_max) AS wind_speed_max
FROM days
GROUP BY ALL
