-- uses: report_periods
WITH placed AS (
    SELECT d.venue_id, reservation_date, max(report_end) AS last_end,
        min([report_start, report_end]) FILTER (reservation_date BETWEEN report_start AND report_end) AS known
    FROM (SELECT DISTINCT venue_id, reservation_date FROM reservations WHERE reservation_date IS NOT NULL) d
    LEFT JOIN report_periods USING (venue_id)
    GROUP BY ALL
)
SELECT venue_id, reservation_date,
    if(reservation_date > last_end, last_end + (1 + 7 * ((reservation_date - last_end - 1) // 7))::int, known[1])
        AS period_start,
    coalesce(known[2], period_start + 6) AS period_end,
    CASE WHEN known IS NOT NULL THEN 'known' WHEN reservation_date > last_end THEN 'future' ELSE 'none' END
        AS period_kind
FROM placed
