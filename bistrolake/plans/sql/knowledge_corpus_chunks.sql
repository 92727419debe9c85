-- uses: silver_reviews
WITH documents AS (
    SELECT *, regexp_split_to_array(body, '\r?\n') AS parts,
        if(body LIKE '#%', trim(ltrim(parts[1], '#')), regexp_replace(file_name, '\.[^.]*$', '')) AS title
    FROM text_files
    WHERE kind = 'knowledge' AND body IS NOT NULL
), lines AS (
    SELECT *, count(*) FILTER (line LIKE '## %') OVER (PARTITION BY file_id ORDER BY line_no) AS section
    FROM (SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM documents)
    WHERE line_no > 1
), sections AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY section) - 1 AS chunk_no,
        max(trim(ltrim(line, '#'))) FILTER (line LIKE '## %') AS heading,
        regexp_replace(string_agg(line, chr(10) ORDER BY line_no) FILTER (line NOT LIKE '## %'),
            '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS content
    FROM lines
    GROUP BY file_id, section
    HAVING content <> ''
)
SELECT 'doc:' || file_id || ':' || coalesce(chunk_no, 0) AS chunk_id, venue_id, heading,
    if(content IS NULL, body, concat_ws(chr(10), '# ' || title, '## ' || nullif(heading, ''), content)) AS chunk_text
FROM documents LEFT JOIN sections USING (file_id)
UNION ALL
SELECT 'review:' || review_id, s.venue_id, NULL, concat_ws(chr(10),
    concat('Reseña de ', s.author, ' en ', s.platform, ' (', coalesce(review_date::varchar, 'fecha desconocida'), '):'),
    review_text, 'Aspectos positivos: ' || positive_aspects, 'Aspectos negativos: ' || negative_aspects)
FROM silver_reviews s JOIN reviews USING (review_id)
