-- One row per venue and observed day, with sunshine in hours.
SELECT DISTINCT venue_id, weather_date, temperature_max, temperature_min, temperature_mean, precipitation_mm,
    precipitation_hours, wind_speed_max, sunshine_duration_s / 3600 AS sunshine_duration_h
FROM weather_days
