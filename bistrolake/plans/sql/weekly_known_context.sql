-- uses: report_periods, holiday_days, event_occurrences
WITH days AS (
    SELECT w.venue_id, report_start, w.day, holiday_name, count(entry_id) AS events, list(entry_id) AS entries,
        coalesce(avg(intensity), 0) AS mean_intensity, coalesce(max(intensity), 0) AS max_intensity
    FROM (
        SELECT *, report_start + unnest(range(7))::int AS day FROM report_periods WHERE report_end - report_start = 6
    ) w
    LEFT JOIN holiday_days h USING (venue_id, day)
    LEFT JOIN event_occurrences e ON e.venue_id = w.venue_id AND event_date = w.day
    GROUP BY ALL
)
SELECT venue_id, report_start, count(holiday_name) AS holiday_days, count(*) FILTER (events > 0) AS event_days,
    len(list_distinct(flatten(list(entries)))) AS distinct_events, avg(events) AS event_count_mean,
    max(events) AS event_count_max, coalesce(avg(mean_intensity) FILTER (events > 0), 0) AS intensity_mean,
    max(max_intensity) AS intensity_max, week(report_start)::int AS iso_week,
    round(sin(2 * pi() * iso_week / 52), 9) AS week_sin, round(cos(2 * pi() * iso_week / 52), 9) AS week_cos
FROM days
GROUP BY venue_id, report_start
