-- uses: csv_records
WITH headers AS (
    SELECT file_id, delimiter, record_no AS header_row,
        coalesce(len(list_intersect(
            [lower(trim(field)) FOR field IN fields], [lower(trim(r.source_name)) FOR r IN proposal.renames]
        )), 0)::int AS matched_names
    FROM text_files JOIN csv_records USING (file_id)
    WHERE proposal.approved AND proposal.entity IS NOT NULL AND abs(record_no - proposal.header_row) <= 1
    QUALIFY row_number() OVER (
        PARTITION BY file_id ORDER BY matched_names DESC, record_no <> proposal.header_row, record_no
    ) = 1
)
SELECT file_id, venue_id,
    CASE
        WHEN proposal IS NULL THEN 'no_proposal'
        WHEN proposal.entity IS NULL THEN 'unrecognized'
        WHEN proposal.approved IS NOT TRUE THEN 'unapproved'
        WHEN header_row IS NULL THEN 'unreadable'
        ELSE 'loaded'
    END AS outcome,
    delimiter, header_row, matched_names, records - header_row - 1 AS data_rows
FROM text_files
LEFT JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS records FROM csv_records GROUP BY ALL) USING (file_id)
WHERE kind = 'partner'
