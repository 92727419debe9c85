-- The data records of files with a header line, as a map from header to non-empty field.
-- uses: csv_records
SELECT file_id, r.record_no, venue_id, kind,
    map_from_entries([(name, nullif(r.fields[list_position(h.fields, name)], '')) FOR name IN list_distinct(h.fields)])
        AS field
FROM text_files JOIN csv_records r USING (file_id) JOIN csv_records h USING (file_id)
WHERE h.record_no = 0 AND r.record_no > 0
