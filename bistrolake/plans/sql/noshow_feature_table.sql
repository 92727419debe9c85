-- uses: silver_reservations, holiday_days, daily_weather
WITH kept AS (
    SELECT s.*, shift, dining_zone, reservation_datetime
    FROM silver_reservations s JOIN reservations USING (row_id)
    WHERE status_group IN ('completada', 'no_show') AND s.reservation_date >= DATE '2023-01-01' AND NOT is_walk_in
), cuts AS (
    SELECT venue_id,
        list(reservation_date ORDER BY reservation_date)[1 + ceil(4 * (count(*) - 1) / 5)::int] AS first_test
    FROM kept
    GROUP BY ALL
), usual AS (
    SELECT venue_id, median(temperature_mean) AS temperature, median(precipitation_mm) AS precipitation
    FROM daily_weather
    GROUP BY ALL
)
SELECT row_id, k.venue_id, reservation_date, status_group = 'no_show' AS is_no_show, origin, people, shift, dining_zone,
    lead_hours, ln(1 + if(lead_hours < 0, 0, lead_hours)) AS log_lead,
    hour(reservation_datetime) + minute(reservation_datetime) / 60 AS hour_of_day, h.day IS NOT NULL AS is_holiday,
    if(shift IS NULL, NULL, count(*) OVER (PARTITION BY k.venue_id, reservation_date, shift) - 1)
        AS same_shift_bookings,
    coalesce(temperature_mean, temperature) AS temperature_mean,
    coalesce(precipitation_mm, precipitation) AS precipitation_mm, reservation_date >= first_test AS is_test
FROM kept k
JOIN cuts USING (venue_id)
LEFT JOIN usual USING (venue_id)
LEFT JOIN holiday_days h ON h.venue_id = k.venue_id AND h.day = reservation_date
LEFT JOIN daily_weather w ON w.venue_id = k.venue_id AND weather_date = reservation_date
