-- uses: daily_weather
WITH distances AS (
    SELECT *, least(abs(day_of_year - dayofyear(weather_date)), 365 - abs(day_of_year - dayofyear(weather_date))) <= 7
        AS is_near
    FROM (SELECT *, unnest(range(1, 367))::int AS day_of_year FROM daily_weather)
    QUALIFY is_near OR NOT bool_or(is_near) OVER (PARTITION BY venue_id, day_of_year)
)
SELECT venue_id, day_of_year, count(*) AS sample_days, count(DISTINCT year(weather_date)) AS sample_years,
    avg(COLUMNS('^(temperature|precipitation|wind|sunshine)'))
FROM distances
GROUP BY ALL
