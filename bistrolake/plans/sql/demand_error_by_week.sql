-- uses: held_out_demand
SELECT venue_id, report_start, count(*) AS article_count, sum(units) AS actual_units, sum(predicted) AS predicted_units,
    avg(abs(predicted - units)) AS mae, sqrt(avg((predicted - units) ** 2)) AS rmse,
    sum(abs(predicted - units)) / nullif(sum(abs(units)), 0) AS wape,
    sum(predicted) / nullif(sum(units), 0) AS volume_ratio,
    count(*) FILTER (in_both) / least(count(*), 20) AS top20_overlap
FROM (
    SELECT *, row_number() OVER (week ORDER BY units DESC, article_code) <= 20
        AND row_number() OVER (week ORDER BY predicted DESC, article_code) <= 20 AS in_both
    FROM held_out_demand
    WINDOW week AS (PARTITION BY venue_id, report_start)
)
GROUP BY ALL
