-- uses: knowledge_corpus_chunks
WITH tokenised AS (
    SELECT *, count(*) OVER (PARTITION BY venue_id) AS n,
        regexp_extract_all(strip_accents(lower(chunk_text)), '[\pL\pN_]{2,}') AS tokens
    FROM knowledge_corpus_chunks
), counted AS (
    SELECT chunk_id, term, venue_id, count(*) AS term_count,
        count(*) OVER (PARTITION BY venue_id, term) AS chunk_frequency,
        term_count * (ln((1 + n) / (1 + chunk_frequency)) + 1) AS raw
    FROM (
        SELECT *, unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
        FROM tokenised
    )
    GROUP BY chunk_id, term, venue_id, n
)
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY chunk_id)) AS weight FROM counted
