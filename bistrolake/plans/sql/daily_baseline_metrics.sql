-- uses: daily_sales
WITH days AS (
    SELECT venue_id, service_date, weekday, round(revenue, 2) AS actual, lag(actual) OVER in_time AS previous_day,
        row_number() OVER in_time - 1 AS place, count(*) OVER (PARTITION BY venue_id) - 1 AS n,
        place BETWEEN 1 AND 4 * n // 5 AS is_training
    FROM daily_sales
    WINDOW in_time AS (PARTITION BY venue_id ORDER BY service_date)
), baselines AS (
    SELECT d.venue_id, d.actual, d.previous_day, week.actual AS previous_week,
        avg(d.actual) FILTER (d.is_training) OVER (PARTITION BY d.venue_id, d.weekday) AS weekday_mean,
        avg(d.actual) FILTER (d.is_training) OVER (PARTITION BY d.venue_id) AS train_mean
    FROM days d LEFT JOIN days week ON week.venue_id = d.venue_id AND week.service_date = d.service_date - 7
    QUALIFY d.n >= 10 AND d.place > 4 * d.n // 5
), errors AS (
    SELECT *, abs(predicted - actual) AS error, 100 * error / nullif(abs(actual), 0) AS pct
    FROM baselines UNPIVOT (predicted FOR baseline IN (previous_day, previous_week, weekday_mean, train_mean))
)
SELECT venue_id, baseline, count(*) AS test_days, avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse,
    median(error) AS median_abs_error, max(error) AS max_abs_error,
    1 - avg(error ** 2) / nullif(var_pop(actual), 0) AS r2, avg(pct) AS mape,
    avg(200 * error / nullif(abs(actual) + abs(predicted), 0)) AS smape,
    100 * avg((pct <= 25 + 1e-9)::int) AS within_25_pct
FROM errors
GROUP BY ALL
