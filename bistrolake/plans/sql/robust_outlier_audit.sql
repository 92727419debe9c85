WITH measures (venue_id, measure, value) AS (
    SELECT venue_id, 'document_total', document_total FROM tickets
    UNION ALL SELECT venue_id, 'people', people FROM reservations
    UNION ALL SELECT venue_id, 'temperature_max', temperature_max FROM weather_days
    UNION ALL SELECT venue_id, 'precipitation_mm', precipitation_mm FROM weather_days
), limits AS (
    SELECT venue_id, measure, count(value) AS value_count,
        CASE
            WHEN 10 * count(*) FILTER (value = 0) > 6 * count(value) THEN 'skipped'
            WHEN min(value) = max(value) OR abs(skewness(value)) < 1 THEN 'z'
            ELSE 'mad'
        END AS rule_used,
        avg(value) AS mean, stddev_samp(value) AS deviation, median(value) AS middle,
        if(mad(value) = 0, 0.01, mad(value) / 0.6744897502) AS scale,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.999) AS p999
    FROM measures
    GROUP BY ALL
    HAVING count(value) >= 3
)
SELECT venue_id, measure, value_count, rule_used,
    count(*) FILTER (
        value NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
        AND (rule_used = 'z' AND abs(value - mean) > 3 * deviation
            OR rule_used = 'mad' AND abs(value - middle) > 8 * scale)
    ) AS outlier_count,
    if(outlier_count > 0, p999, NULL) AS flag_threshold,
    if(outlier_count > 0, count(*) FILTER (value > p999 + 1e-9), 0) AS flagged_count
FROM measures JOIN limits USING (venue_id, measure)
GROUP BY venue_id, measure, value_count, rule_used, p999
