-- uses: daily_sales, holiday_days, silver_event_days, daily_booking_outcomes, daily_weather
SELECT s.venue_id, service_date, revenue, ticket_count, ticket_mean, ticket_median, weekday,
    weekday IN (4, 5) AS is_weekend, h.day IS NOT NULL AS is_holiday,
    coalesce(holiday_name, 'sin_festivo') AS holiday_name, event_date IS NOT NULL AS has_event,
    coalesce(event_intensity, 0) AS event_intensity, coalesce(event_level, 'Sin evento') AS event_level,
    coalesce(bookings_total, 0) AS bookings_total, coalesce(guests_completed, 0) AS guests_completed,
    coalesce(no_show_rate, 0) AS no_show_rate, coalesce(cancellation_rate, 0) AS cancellation_rate,
    w.* EXCLUDE (venue_id, weather_date)
FROM daily_sales s
LEFT JOIN holiday_days h ON h.venue_id = s.venue_id AND h.day = service_date
LEFT JOIN silver_event_days e ON e.venue_id = s.venue_id AND event_date = service_date
LEFT JOIN daily_booking_outcomes b ON b.venue_id = s.venue_id AND reservation_date = service_date
LEFT JOIN daily_weather w ON w.venue_id = s.venue_id AND weather_date = service_date
