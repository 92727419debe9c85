-- uses: daily_weather, weather_climatology
WITH responses AS (
    SELECT file_id, venue_id, json_transform(body::json -> 'daily', '{
        "time": ["varchar"], "temperature_2m_max": ["double"], "temperature_2m_min": ["double"],
        "temperature_2m_mean": ["double"], "precipitation_sum": ["double"], "precipitation_hours": ["double"],
        "wind_speed_10m_max": ["double"], "sunshine_duration": ["double"]}') AS d
    FROM (SELECT file_id, venue_id, if(json_valid(body), body, NULL) AS body FROM text_files WHERE kind = 'forecast')
), dates AS (
    SELECT venue_id, unnest(generate_series(DATE '2026-07-01', DATE '2026-08-31', INTERVAL 1 DAY))::date AS weather_date
    FROM (SELECT DISTINCT venue_id FROM weather_days)
), forecasts AS (
    SELECT venue_id, weather_date, d.temperature_2m_max[i], d.temperature_2m_min[i], d.temperature_2m_mean[i],
        d.precipitation_sum[i], d.precipitation_hours[i], d.wind_speed_10m_max[i], d.sunshine_duration[i] / 3600,
        file_id
    FROM (SELECT *, list_position(d."time", weather_date::varchar) AS i FROM dates JOIN responses USING (venue_id))
), candidates AS (
    SELECT *, 0 AS file_id, 1 AS preference FROM daily_weather SEMI JOIN dates USING (venue_id, weather_date)
    UNION ALL
    SELECT *, 2 FROM forecasts WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT dates.*, c.* EXCLUDE (venue_id, day_of_year, sample_days, sample_years), 0, 3
    FROM dates JOIN weather_climatology c ON c.venue_id = dates.venue_id AND day_of_year = dayofyear(weather_date)
)
SELECT venue_id, weather_date, ['historical_data', 'live_forecast', 'climatology'][preference] AS weather_source,
    * EXCLUDE (venue_id, weather_date, file_id, preference)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY venue_id, weather_date ORDER BY preference, file_id DESC) = 1
