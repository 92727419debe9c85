-- uses: daily_weather
SELECT venue_id, weather_date, measure, reading
FROM daily_weather UNPIVOT (reading FOR measure IN (temperature_max, precipitation_mm, wind_speed_max))
QUALIFY rank() OVER (PARTITION BY venue_id, measure ORDER BY reading DESC) = 1
