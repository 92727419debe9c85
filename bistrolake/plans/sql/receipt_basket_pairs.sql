-- uses: bronze_receipt_items
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY venue_id, product) AS holders,
        count(DISTINCT receipt_id) OVER (PARTITION BY venue_id) AS baskets
    FROM (SELECT DISTINCT venue_id, receipt_id, product FROM bronze_receipt_items WHERE amount IS NOT NULL)
)
SELECT a.venue_id, a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets,
    count(*) / max(a.baskets) AS support, count(*) / max(a.holders) AS confidence,
    confidence / (max(b.holders) / max(a.baskets)) AS lift
FROM contents a JOIN contents b ON a.receipt_id = b.receipt_id AND a.product < b.product
GROUP BY a.venue_id, a.product, b.product
HAVING count(*) >= 2
