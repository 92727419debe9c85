-- uses: gold_daily_master
WITH variables AS (
    FROM (
        SELECT venue_id, service_date, round(revenue, 2) AS revenue, ticket_count, guests_completed, event_intensity,
            temperature_max, temperature_mean, precipitation_mm
        FROM gold_daily_master
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (venue_id, service_date))))
), pairs AS (
    SELECT venue_id, a.name AS variable_a, b.name AS variable_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM variables a JOIN variables b USING (venue_id, service_date)
    WHERE a.name < b.name
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY venue_id, variable_a, variable_b ORDER BY x)
            + count(*) OVER (PARTITION BY venue_id, variable_a, variable_b, x) / 2 + 0 * x AS x_rank,
        rank() OVER (PARTITION BY venue_id, variable_a, variable_b ORDER BY y)
            + count(*) OVER (PARTITION BY venue_id, variable_a, variable_b, y) / 2 AS y_rank
    FROM pairs
), measured AS (
    SELECT venue_id, variable_a, variable_b, count(x) AS day_count,
        if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y),
            [corr(x, y), corr(x_rank, y_rank), regr_slope(y, x), regr_intercept(y, x)], NULL) AS fit
    FROM ranked
    GROUP BY ALL
)
SELECT * EXCLUDE (fit), fit[1] AS pearson, fit[2] AS spearman, fit[3] AS slope, fit[4] AS intercept,
    coalesce(abs(fit[1]) > 0.75, false) AS is_collinear
FROM measured
