-- uses: demand_weeks
WITH folds AS (
    SELECT *, weeks - 22 + 4 * (fold - 1) AS first_index,
        median(units) FILTER (period_index < first_index) OVER (PARTITION BY venue_id, fold) AS fallback
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS fold FROM demand_weeks WHERE weeks >= 23)
    QUALIFY period_index BETWEEN first_index AND first_index + 3
), forecasts AS (
    SELECT *, greatest(coalesce(remembered, fallback), 0) AS predicted,
        row_number() OVER (week ORDER BY units DESC, article_code) <= 20
            AND row_number() OVER (week ORDER BY predicted DESC, article_code) <= 20 AS in_both,
        least(count(*) OVER week, 20) AS k
    FROM folds UNPIVOT INCLUDE NULLS (remembered FOR model_name IN (lag_1, rolling_mean_4, expanding_mean))
    WINDOW week AS (PARTITION BY venue_id, model_name, period_index)
)
SELECT venue_id, model_name, fold, count(*) AS row_count, count(remembered) / count(*) AS coverage,
    avg(abs(predicted - units)) AS mae, sqrt(avg((predicted - units) ** 2)) AS rmse,
    sum(abs(predicted - units)) / nullif(sum(abs(units)), 0) AS wape,
    sum(predicted - units) / nullif(sum(units), 0) AS bias,
    sum(in_both::int / k) / count(DISTINCT period_index) AS top20_overlap
FROM forecasts
GROUP BY ALL
