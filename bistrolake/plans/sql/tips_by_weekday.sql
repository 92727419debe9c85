-- uses: silver_tips
WITH dated AS (
    SELECT *, isodow(ticket_date) - 1 AS weekday
    FROM silver_tips
    JOIN (SELECT DISTINCT venue_id, document_id, ticket_date FROM tickets) USING (venue_id, document_id)
    WHERE NOT is_anomalous
), weekdays AS (
    SELECT venue_id, unnest(range(7)) AS weekday FROM (SELECT DISTINCT venue_id FROM dated)
)
SELECT venue_id, weekday::int AS weekday, count(tip) AS tip_count, avg(tip) AS mean_tip,
    avg(100 * tip / nullif(document_amount, 0)) AS mean_tip_pct
FROM weekdays LEFT JOIN dated USING (venue_id, weekday)
GROUP BY ALL
