WITH measures (measure, value) AS (
    SELECT 'document_total', document_total FROM tickets
    UNION ALL SELECT 'units', units FROM article_sales
    UNION ALL SELECT 'amount', amount FROM article_sales
    UNION ALL SELECT 'people', people FROM reservations
)
SELECT measure, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
    quantile_cont(value, 0.999) AS p999, max(value) AS max_value
FROM measures
GROUP BY ALL
