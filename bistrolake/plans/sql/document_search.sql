WITH texts AS (
    SELECT *, regexp_extract_all(strip_accents(lower(text)), '[\pL\pN_]{2,}') AS tokens
    FROM (
        SELECT true AS is_document, doc_id AS id, text FROM documents
        UNION ALL SELECT false, item_id, text FROM benchmark
    )
), counted AS (
    SELECT is_document, id, term, count(*) FILTER (is_document) OVER (PARTITION BY term) AS frequency,
        count(*) * (ln((1 + (SELECT count(*) FROM documents)) / (1 + frequency)) + 1) AS raw
    FROM (
        SELECT is_document, id, unnest(tokens || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(tokens, tokens[2:])])
            AS term
        FROM texts
    )
    WHERE term IS NOT NULL
    GROUP BY is_document, id, term
    QUALIFY frequency > 0
), vectors AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY is_document, id)) AS weight FROM counted
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id))::int AS hit_rank,
    doc_id, score
FROM (
    SELECT q.id AS item_id, d.id AS doc_id, sum(q.weight * d.weight) AS score
    FROM vectors q JOIN vectors d USING (term)
    WHERE d.is_document AND NOT q.is_document
    GROUP BY ALL
)
WHERE score >= 0.05
QUALIFY hit_rank <= 4
