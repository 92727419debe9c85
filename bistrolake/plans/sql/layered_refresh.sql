-- uses: ticket_report_merge, silver_weather_merge, holiday_days, silver_event_days, daily_booking_outcomes
SELECT t.venue_id, ticket_date AS service_date, sum(document_total) AS revenue, count(*) AS ticket_count,
    median(document_total) AS ticket_median, h.day IS NOT NULL AS is_holiday,
    coalesce(event_intensity, 0) AS event_intensity, coalesce(bookings_total, 0) AS bookings_total,
    temperature_mean, precipitation_mm, bool_or(t.merge_action <> 'kept') AS has_new_tickets
FROM ticket_report_merge t
LEFT JOIN holiday_days h ON h.venue_id = t.venue_id AND h.day = ticket_date
LEFT JOIN silver_event_days e ON e.venue_id = t.venue_id AND event_date = ticket_date
LEFT JOIN daily_booking_outcomes b ON b.venue_id = t.venue_id AND reservation_date = ticket_date
LEFT JOIN silver_weather_merge w ON w.venue_id = t.venue_id AND weather_date = ticket_date
GROUP BY ALL
