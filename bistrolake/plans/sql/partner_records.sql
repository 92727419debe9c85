-- The data records of loaded partner files: mapped fields by target, the record's date, and the unmapped fields.
-- uses: csv_records, partner_file_intake
WITH headers AS (
    SELECT *, [r.target_name FOR r IN proposal.renames IF lower(trim(r.source_name)) = lower(trim(header))][1] AS target
    FROM (
        SELECT file_id, f.venue_id, proposal, header_row, generate_subscripts(fields, 1) AS place,
            unnest(fields) AS header
        FROM text_files f JOIN partner_file_intake USING (file_id) JOIN csv_records USING (file_id)
        WHERE record_no = header_row
    )
), mapping AS (
    SELECT *, target IS NOT NULL AND place = min(place) OVER (PARTITION BY file_id, target) AS is_mapped FROM headers
), records AS (
    SELECT file_id, record_no, venue_id, proposal.entity AS entity, proposal.day_first AS day_first,
        map_from_entries(list((target, nullif(fields[place], ''))) FILTER (is_mapped)) AS field,
        coalesce(list(header || '=' || coalesce(fields[place], '') ORDER BY place) FILTER (NOT is_mapped), [])
            AS extra_fields
    FROM mapping JOIN csv_records USING (file_id)
    WHERE record_no > header_row
    GROUP BY ALL
), dated AS (
    SELECT *, trim(field[if(entity = 'reservas', 'reservation_date', 'fecha')]) AS written,
        try_strptime(written, ['%Y-%m-%d', '%d/%m/%Y'])::date AS by_day,
        try_strptime(written, ['%Y-%m-%d', '%m/%d/%Y'])::date AS by_month
    FROM records
)
SELECT *,
    if((count(by_day) OVER file, day_first IS NOT FALSE) > (count(by_month) OVER file, false), by_day, by_month) AS day
FROM dated
WINDOW file AS (PARTITION BY file_id)
