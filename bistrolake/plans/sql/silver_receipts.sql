-- uses: receipt_text_lines, bronze_receipt_items
WITH lines AS (
    SELECT receipt_id, line_no, upper(line_text) AS line,
        contains(line, 'BASE') AND contains(line, 'IVA') AS is_heading,
        [replace(replace(a, '.', ''), ',', '.')::double
            FOR a IN regexp_extract_all(line_text, '\d{1,6}(\.\d{3})*,\d{2}')]
            AS amounts
    FROM receipt_text_lines
), below AS (
    SELECT a.receipt_id, a.line, a.is_heading, b.amounts, b.line_no - a.line_no AS ahead, (-a.line_no, ahead) AS choice
    FROM lines a JOIN lines b ON a.receipt_id = b.receipt_id AND b.line_no - a.line_no BETWEEN 0 AND 4
    WHERE len(b.amounts) > 0
), totals AS (
    SELECT receipt_id,
        arg_min(amounts, choice) FILTER (is_heading AND ahead > 0 AND len(amounts) >= 3) AS tax,
        arg_min(amounts[-1], choice) FILTER (
            regexp_matches(line, '\bTOTAL\b') AND NOT is_heading AND NOT contains(line, 'TOTAL IVA') AND ahead <= 3
        ) AS total,
        arg_min(amounts[-1], choice) FILTER (contains(line, 'EFECTIVO') AND ahead <= 1) AS cash,
        arg_min(amounts[-1], choice) FILTER (contains(line, 'TARJETA') AND ahead <= 1) AS card
    FROM below
    GROUP BY ALL
), items AS (
    SELECT receipt_id, count(*) AS items, sum(coalesce(amount, 0)) AS item_sum FROM bronze_receipt_items GROUP BY ALL
)
SELECT receipt_id, venue_id, tax[1] AS base, tax[3] AS vat, total, cash, card, coalesce(items, 0) AS item_count,
    item_sum, round(total - item_sum, 2) AS difference, coalesce(abs(difference) <= 0.05, false) AS is_balanced
FROM receipt_pdfs LEFT JOIN totals USING (receipt_id) LEFT JOIN items USING (receipt_id)
WHERE words IS NOT NULL
