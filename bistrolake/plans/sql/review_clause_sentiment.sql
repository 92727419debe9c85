-- uses: folded_reviews
WITH clauses AS (
    SELECT review_id, generate_subscripts(pieces, 1)::int AS clause_no, unnest(pieces) AS clause_text
    FROM (
        SELECT review_id, [
            regexp_replace(piece, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
            FOR piece IN regexp_split_to_array(review_text, '[.;\n]|,[\s\p{Z}]*(pero|aunque|sin embargo)')
            IF regexp_matches(piece, '[^\s\p{Z}]')
        ] AS pieces
        FROM folded_reviews
    )
), tokens AS (
    SELECT review_id, clause_no, generate_subscripts(words, 1) AS place, unnest(words) AS term
    FROM (SELECT *, regexp_extract_all(lower(strip_accents(clause_text)), '[a-z]+') AS words FROM clauses)
), worths AS (
    SELECT review_id, clause_no,
        CASE WHEN 'positive' IN kinds THEN 1 WHEN 'negative' IN kinds THEN -1 ELSE 0 END
            * if(bool_or('intensifier' IN kinds) OVER before, 1.5, 1)
            * if(bool_or('negator' IN kinds) OVER before, -1, 1) AS worth
    FROM tokens LEFT JOIN (SELECT term, list(kind) AS kinds FROM review_terms GROUP BY ALL) USING (term)
    WINDOW before AS (PARTITION BY review_id, clause_no ORDER BY place ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
)
SELECT review_id, clause_no, clause_text, greatest(-1, least(1, coalesce(sum(worth), 0)::double / 3)) AS score
FROM clauses LEFT JOIN worths USING (review_id, clause_no)
GROUP BY ALL
