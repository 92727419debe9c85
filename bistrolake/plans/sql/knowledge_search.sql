-- uses: knowledge_corpus_chunks, knowledge_tfidf_index
WITH asked AS (
    SELECT *, unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM (
        SELECT DISTINCT venue_id, prompt, regexp_extract_all(strip_accents(lower(prompt)), '[\pL\pN_]{2,}') AS tokens
        FROM assistant_answers
    )
), questions AS (
    SELECT venue_id, prompt, term, sum(ln((1 + n) / (1 + chunk_frequency)) + 1) AS raw,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY venue_id, prompt)) AS question_weight
    FROM asked
    JOIN (SELECT DISTINCT venue_id, term, chunk_frequency FROM knowledge_tfidf_index) USING (venue_id, term)
    JOIN (SELECT venue_id, count(*) AS n FROM knowledge_corpus_chunks GROUP BY ALL) USING (venue_id)
    GROUP BY venue_id, prompt, term
)
SELECT venue_id, prompt,
    (row_number() OVER (PARTITION BY venue_id, prompt ORDER BY round(score, 9) DESC, chunk_id))::int AS hit_rank,
    chunk_id, score
FROM (
    SELECT venue_id, prompt, chunk_id, sum(question_weight * weight) AS score
    FROM questions JOIN knowledge_tfidf_index USING (venue_id, term)
    GROUP BY ALL
)
WHERE score >= 0.05
QUALIFY hit_rank <= 4
