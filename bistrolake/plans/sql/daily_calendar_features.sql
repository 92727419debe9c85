-- uses: daily_sales, holiday_days, daily_weather
SELECT s.venue_id, service_date, year(service_date)::int AS calendar_year, quarter(service_date)::int AS quarter_no,
    month(service_date)::int AS month_no, week(service_date)::int AS iso_week,
    dayofyear(service_date)::int AS day_of_year, weekday, weekday >= 5 AS is_weekend,
    sin(2 * pi() * day_of_year / 365.25) AS year_sin, cos(2 * pi() * day_of_year / 365.25) AS year_cos,
    sin(2 * pi() * weekday / 7) AS week_sin, cos(2 * pi() * weekday / 7) AS week_cos,
    ahead.day IS NOT NULL AS holiday_tomorrow, behind.day IS NOT NULL AS holiday_yesterday,
    weekday = 0 AND holiday_tomorrow OR weekday = 4 AND holiday_yesterday AS is_bridge,
    temperature_max - temperature_min AS temperature_range, coalesce(precipitation_mm > 0, false) AS is_rainy,
    coalesce(temperature_max >= 30, false) AS is_hot, coalesce(temperature_min <= 5, false) AS is_cold
FROM daily_sales s
LEFT JOIN holiday_days ahead ON ahead.venue_id = s.venue_id AND ahead.day = service_date + 1
LEFT JOIN holiday_days behind ON behind.venue_id = s.venue_id AND behind.day = service_date - 1
LEFT JOIN daily_weather w ON w.venue_id = s.venue_id AND weather_date = service_date
