SELECT venue_id, article_code, report_start, report_end, units, if(amount <= 0 AND units > 0, 0, amount) AS amount,
    amount <= 0 AND units > 0 AS is_invitation,
    if(report_start <= report_end, report_end - report_start + 1, NULL)::int AS period_days,
    units / period_days AS units_per_day
FROM article_sales
