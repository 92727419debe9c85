-- uses: gold_daily_master
WITH conditions AS (
    SELECT venue_id, revenue, weekday::varchar AS weekday, strftime(service_date, '%Y-%m') AS month,
        event_level AS event,
        CASE
            WHEN precipitation_mm <= 0 THEN 'none' WHEN precipitation_mm <= 1 THEN 'light'
            WHEN precipitation_mm <= 5 THEN 'moderate' WHEN precipitation_mm > 5 THEN 'heavy'
        END AS rain,
        'q' || (1 + list_sum([(temperature_mean > cut + 1e-9)::int FOR cut IN quartiles])) AS temperature
    FROM (
        SELECT *, quantile_cont(temperature_mean, [0.25, 0.5, 0.75]) OVER (PARTITION BY venue_id) AS quartiles
        FROM gold_daily_master
    )
)
SELECT venue_id, factor, bucket, count(*) AS day_count, avg(revenue) AS mean_revenue, median(revenue) AS median_revenue,
    stddev_samp(revenue) AS std_revenue, stddev_samp(revenue) / sqrt(count(*)) AS std_error
FROM conditions UNPIVOT (bucket FOR factor IN (weekday, month, event, rain, temperature))
GROUP BY ALL
