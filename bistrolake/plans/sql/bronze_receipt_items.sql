-- uses: receipt_text_lines
WITH lines AS (
    SELECT receipt_id, line_no, upper(line_text) AS line, regexp_matches(line, '^\d{1,4},\d{3}( |$)') AS has_quantity
    FROM receipt_text_lines
    WINDOW receipt AS (PARTITION BY receipt_id)
    QUALIFY line_no >= coalesce(
        min(line_no + 1) FILTER (line ~ '.*UNID.*' AND line ~ '.*DESCRIP.*' AND line ~ '.*(PRECIO|IMPORTE).*')
            OVER receipt,
        min(line_no) FILTER (has_quantity) OVER receipt)
), listed AS (
    SELECT *, count(*) FILTER (has_quantity) OVER so_far AS item
    FROM lines
    WINDOW so_far AS (PARTITION BY receipt_id ORDER BY line_no)
    QUALIFY NOT bool_or(regexp_matches(line,
        '^(BASE|% IVA|TOTAL|GRACIAS|EFECTIVO|TARJETA|WWW\.|LE ATENDI|CLIENTE|N\.I\.F|NOMBRE|DIRECCI|POBLACI)'
    )) OVER so_far
), items AS (
    SELECT *,
        [CASE
            WHEN regexp_full_match(word, 'INVITA\.?|INVITADO|DTO\.?') THEN 0
            WHEN regexp_full_match(word, '\d{1,6}(\.\d{3})*,\d{2}')
                THEN replace(replace(word, '.', ''), ',', '.')::double
        END FOR word IN words] AS prices,
        len(words) >= 4 AND prices[-1] + prices[-2] IS NOT NULL AS is_priced
    FROM (
        SELECT receipt_id, item, string_split(string_agg(line, ' ' ORDER BY line_no), ' ') AS words
        FROM listed WHERE item > 0 GROUP BY ALL
    )
    WHERE len(words) > 1
)
SELECT receipt_id, (row_number() OVER (PARTITION BY receipt_id ORDER BY item))::int AS item_no, venue_id,
    replace(i.words[1], ',', '.')::double AS quantity,
    trim(regexp_replace(array_to_string(i.words[2:if(is_priced, -3, -1)], ' '), '[., ]+', ' ', 'g')) AS product,
    if(is_priced, prices[-2], NULL) AS unit_price, if(is_priced, prices[-1], NULL) AS amount,
    contains(array_to_string(i.words, ' '), 'INVITA') AS is_invitation
FROM items i JOIN receipt_pdfs USING (receipt_id)
