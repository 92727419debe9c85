-- uses: held_out_demand
WITH errors AS (
    SELECT venue_id, article_code, count(*) AS test_weeks, sum(units) AS actual_units,
        sum(predicted) AS predicted_units,
        sum(abs(predicted - units)) AS absolute_error
    FROM held_out_demand
    GROUP BY ALL
)
SELECT *, absolute_error / test_weeks AS mae,
    if(actual_units > 0, absolute_error / actual_units, NULL) AS relative_error,
    (row_number() OVER worst_first)::int AS error_rank,
    absolute_error / nullif(sum(absolute_error) OVER venue, 0) AS error_share,
    sum(absolute_error) OVER worst_first / nullif(sum(absolute_error) OVER venue, 0) AS cumulative_share
FROM errors
WINDOW venue AS (PARTITION BY venue_id),
    worst_first AS (PARTITION BY venue_id ORDER BY round(absolute_error, 9) DESC, article_code)
