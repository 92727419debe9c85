WITH RECURSIVE placed AS (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, page_no ORDER BY y0, x0, word) AS place
    FROM (SELECT receipt_id, unnest(words, recursive := true) FROM receipt_pdfs)
    WHERE COLUMNS(*) IS NOT NULL
), walked AS (
    SELECT *, 1 AS line, y0 AS y_sum, 1 AS size FROM placed WHERE place = 1
    UNION ALL
    SELECT p.*, line + if(p.y0 - y_sum / size <= 3, 0, 1), p.y0 + if(p.y0 - y_sum / size <= 3, y_sum, 0),
        1 + if(p.y0 - y_sum / size <= 3, size, 0)
    FROM walked w JOIN placed p ON p.receipt_id = w.receipt_id AND p.page_no = w.page_no AND p.place = w.place + 1
), lines AS (
    SELECT receipt_id, page_no, line,
        trim(regexp_replace(string_agg(word, ' ' ORDER BY x0, y0, word), '[\s\p{Z}]+', ' ', 'g')) AS line_text
    FROM walked
    GROUP BY ALL
)
SELECT receipt_id, (row_number() OVER (PARTITION BY receipt_id ORDER BY page_no, line))::int AS line_no, page_no,
    line_text
FROM lines
WHERE line_text <> ''
