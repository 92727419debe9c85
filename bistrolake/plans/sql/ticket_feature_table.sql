-- uses: daily_sales
WITH remembered AS (
    SELECT *, count(*) OVER earlier AS known, list_reverse(list(ticket_avg) OVER earlier) AS spend,
        list_reverse(list(revenue) OVER earlier) AS takings, list_reverse(list(ticket_count) OVER earlier) AS volume,
        last(ticket_median) OVER earlier AS median_lag_1
    FROM daily_sales
    WINDOW earlier AS (PARTITION BY venue_id ORDER BY service_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT venue_id, service_date, revenue, ticket_count, ticket_avg, ticket_median, ticket_std,
    spend[1] AS avg_lag_1, spend[3] AS avg_lag_3, spend[7] AS avg_lag_7, spend[14] AS avg_lag_14,
    spend[21] AS avg_lag_21, spend[28] AS avg_lag_28,
    if(known >= 2, list_avg(spend[:3]), NULL) AS avg_mean_3, if(known >= 2, list_avg(spend[:7]), NULL) AS avg_mean_7,
    if(known >= 4, list_avg(spend[:14]), NULL) AS avg_mean_14, if(known >= 9, list_avg(spend), NULL) AS avg_mean_28,
    list_stddev_samp(spend[:7]) AS avg_std_7, if(known >= 9, list_stddev_samp(spend), NULL) AS avg_std_28,
    avg_mean_7 - avg_mean_28 AS avg_trend,
    takings[1] AS revenue_lag_1, takings[7] AS revenue_lag_7, takings[14] AS revenue_lag_14,
    if(known >= 2, list_avg(takings[:7]), NULL) AS revenue_mean_7,
    volume[1] AS count_lag_1, volume[7] AS count_lag_7, volume[14] AS count_lag_14,
    if(known >= 2, list_avg(volume[:7]), NULL) AS count_mean_7, median_lag_1
FROM remembered
