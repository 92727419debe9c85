WITH lines AS (
    SELECT file_id, venue_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM text_files WHERE kind = 'weather')
), placed AS (
    SELECT *, string_split(line, ',') AS fields,
        ['hourly', 'daily'][count(*) FILTER (line LIKE 'time%') OVER so_far] AS block,
        string_split(arg_max(line, line_no) FILTER (line LIKE 'time%') OVER so_far, ',') AS headers
    FROM lines
    WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY count(*) FILTER (line LIKE 'time%') OVER (PARTITION BY file_id) = 2
), cells AS (
    SELECT *, generate_subscripts(headers, 1) - 1 AS column_no, unnest(headers) AS header,
        if(block = 'hourly', try_strptime(fields[1], '%Y-%m-%dT%H:%M'), try_strptime(fields[1], '%Y-%m-%d'))
            AS observed_at
    FROM placed
)
SELECT file_id, line_no::int AS line_no, column_no::int AS column_no, venue_id, block, observed_at,
    split_part(header, ' (', 1) AS measure, nullif(regexp_extract(header, ' \((.*)\)', 1), '') AS unit,
    try_cast(regexp_extract(fields[column_no + 1], '^[+-]?(\d+\.?\d*|\.\d+)$') AS double) AS reading
FROM cells
WHERE column_no > 0 AND observed_at IS NOT NULL AND length(fields[1]) = if(block = 'hourly', 16, 10)
