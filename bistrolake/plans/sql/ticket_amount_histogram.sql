WITH amounts AS (
    SELECT venue_id, round(100 * document_total)::bigint AS cents, min(cents) OVER venue AS low,
        max(cents) OVER venue AS high, if(high = low, 0, least(30 * (cents - low) // (high - low), 29)) AS bin_no
    FROM tickets
    WINDOW venue AS (PARTITION BY venue_id)
), bins AS (
    SELECT *, unnest(range(30)) AS bin_no FROM (SELECT DISTINCT venue_id, low, high FROM amounts)
)
SELECT venue_id, bin_no::int AS bin_no, (low + bin_no * (high - low) / 30) / 100 AS bin_low,
    (low + (bin_no + 1) * (high - low) / 30) / 100 AS bin_high, count(cents) AS row_count
FROM bins LEFT JOIN amounts USING (venue_id, low, high, bin_no)
GROUP BY ALL
