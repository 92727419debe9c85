-- uses: daily_sales
SELECT s.venue_id, service_date, count(reference_code) AS advance_count,
    coalesce(sum(people), 0)::bigint AS advance_guests, count(*) FILTER (people > 20) AS advance_large_parties,
    avg(reservation_date - created_date) AS mean_lead_days
FROM daily_sales s
LEFT JOIN reservations r ON r.venue_id = s.venue_id AND reservation_date = service_date AND created_date < service_date
GROUP BY ALL
