SELECT venue_id, date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
    count(*) FILTER (change_type = 'create') AS creates, count(*) FILTER (change_type = 'update') AS updates,
    count(*) FILTER (change_type = 'cancel') AS cancels,
    coalesce(sum(people) FILTER (change_type = 'create' AND people > 0), 0)::bigint AS guests_requested
FROM (SELECT DISTINCT * FROM booking_log)
GROUP BY ALL
