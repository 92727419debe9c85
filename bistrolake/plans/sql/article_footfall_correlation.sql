-- uses: period_drivers
SELECT venue_id, article_code, count(*) AS period_count,
    if(count(*) >= 5, nullif(corr(units, guests_completed), 'NaN'), NULL) AS guest_correlation
FROM (
    SELECT venue_id, article_code, report_start, report_end, sum(units) AS units
    FROM article_sales WHERE NOT (amount <= 0 AND units > 0) GROUP BY ALL
)
JOIN period_drivers USING (venue_id, report_start, report_end)
WHERE guests_completed IS NOT NULL
GROUP BY ALL
