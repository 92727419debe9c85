-- uses: bronze_weather_blocks
SELECT venue_id, observed_at,
    first(reading ORDER BY column_no) FILTER (measure = 'temperature_2m') AS temperature,
    (first(reading ORDER BY column_no) FILTER (measure = 'weather_code'))::int AS weather_code,
    first(reading ORDER BY column_no) FILTER (measure = 'rain') AS rain_mm
FROM bronze_weather_blocks
WHERE block = 'hourly'
GROUP BY venue_id, observed_at, file_id, line_no
QUALIFY row_number() OVER (PARTITION BY venue_id, observed_at ORDER BY file_id DESC, line_no DESC) = 1
