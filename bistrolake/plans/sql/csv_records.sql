-- The records of every CSV file, numbered from 0. A separator counts where an even number of quotes precedes it.
WITH files AS (
    SELECT *, if(kind = 'partner', candidates[list_position(counts, list_max(counts))], ',') AS delimiter
    FROM (
        SELECT file_id, kind, replace(ltrim(body, chr(65279)), chr(13) || chr(10), chr(1)) AS content,
            [',', ';', chr(9), '|'] AS candidates,
            [len(string_split(split_part(body, chr(10), 1), mark)) FOR mark IN [',', ';', chr(9), '|']] AS counts
        FROM text_files
        WHERE kind IN ('holidays', 'events', 'engagement', 'partner')
    )
), letters AS (
    SELECT *, count(*) FILTER (letter = '"') OVER (PARTITION BY file_id ORDER BY place) % 2 = 0 AS is_outside,
        is_outside AND letter IN (chr(1), chr(10)) AS ends_record, is_outside AND letter = delimiter AS ends_field
    FROM (
        SELECT file_id, delimiter, generate_subscripts(parts, 1) AS place, unnest(parts) AS letter
        FROM (SELECT *, regexp_extract_all(content, '(?s).') AS parts FROM files)
    )
), fields AS (
    SELECT file_id, delimiter, line_no, field_no,
        replace(string_agg(if(ends_field, '', letter), '' ORDER BY place), chr(1), chr(13) || chr(10)) AS written,
        bool_or(ends_field) AS follows_delimiter
    FROM (
        SELECT *, count(*) FILTER (ends_record) OVER so_far AS line_no,
            count(*) FILTER (ends_field) OVER so_far AS field_no
        FROM letters
        WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
    )
    WHERE NOT ends_record
    GROUP BY ALL
)
SELECT file_id, delimiter, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::int AS record_no,
    if(first(follows_delimiter ORDER BY field_no), [''], [])
        || list(if(written LIKE '"%"', replace(written[2:-2], '""', '"'), written) ORDER BY field_no) AS fields
FROM fields
GROUP BY file_id, delimiter, line_no
