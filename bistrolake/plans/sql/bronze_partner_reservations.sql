-- uses: partner_records
SELECT file_id, record_no, venue_id, day AS reservation_date,
    day + try_strptime(coalesce(trim(field['reservation_time']), '00:00'), ['%H:%M', '%H:%M:%S'])::time
        AS reservation_datetime,
    try_cast(regexp_extract(trim(field['people']), '^([+-]?\d+)(\.0*)?$', 1) AS bigint) AS people,
    field['status'] AS status, field['shift'] AS shift, extra_fields
FROM partner_records
WHERE entity = 'reservas'
