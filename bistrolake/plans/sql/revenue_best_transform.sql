-- uses: gold_daily_master
WITH standardised AS (
    SELECT *, (value - avg(value) OVER variable) / nullif(stddev_pop(value) OVER variable, 0) AS z
    FROM (
        SELECT venue_id, revenue, guests_completed, temperature_mean, precipitation_mm, wind_speed_max
        FROM gold_daily_master
    ) UNPIVOT (value FOR variable_name IN (COLUMNS(* EXCLUDE (venue_id, revenue))))
    WINDOW variable AS (PARTITION BY venue_id, variable_name)
), measured AS (
    SELECT venue_id, variable_name, count(*) AS day_count,
        [abs(r) FOR r IN [
            corr(x, revenue), corr(ln(x), revenue), corr(exp(x), revenue), corr(x ** 2, revenue),
            corr(sqrt(x), revenue), corr(x ** 4, revenue), corr(x ** 0.25, revenue)
        ]] AS strengths
    FROM (SELECT *, z + 1.0001 * abs(min(z) OVER (PARTITION BY venue_id, variable_name)) AS x FROM standardised)
    GROUP BY venue_id, variable_name
    HAVING count(DISTINCT value) >= 3 AND count(DISTINCT round(revenue, 6)) > 1
)
SELECT venue_id, variable_name, day_count,
    ['identity', 'log', 'exp', 'square', 'sqrt', 'fourth_power', 'fourth_root'][best] AS best_transform,
    strengths[best] AS best_abs_correlation, strengths[1] AS identity_abs_correlation
FROM (SELECT *, list_position([r >= list_max(strengths) - 1e-9 FOR r IN strengths], true) AS best FROM measured)
