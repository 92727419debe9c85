-- uses: daily_sales
WITH remembered AS (
    SELECT *, list_reverse(list(revenue) OVER earlier) AS past
    FROM daily_sales
    WINDOW earlier AS (PARTITION BY venue_id ORDER BY service_date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
), windows AS (
    SELECT *, if(len(past) >= 2, past[:3], NULL) AS last_3, if(len(past) >= 2, past[:7], NULL) AS last_7,
        if(len(past) >= 4, past[:14], NULL) AS last_14, if(len(past) >= 9, past[:28], NULL) AS last_28,
        if(len(past) >= 30, past, NULL) AS last_90
    FROM remembered
)
SELECT venue_id, service_date, revenue,
    past[1] AS lag_1, past[3] AS lag_3, past[7] AS lag_7, past[14] AS lag_14, past[21] AS lag_21, past[28] AS lag_28,
    list_avg(last_3) AS mean_3, list_avg(last_7) AS mean_7, list_avg(last_14) AS mean_14,
    list_avg(last_28) AS mean_28, list_avg(last_90) AS mean_90,
    list_stddev_samp(last_7) AS std_7, list_stddev_samp(last_14) AS std_14, list_stddev_samp(last_28) AS std_28,
    list_sum(last_7) AS sum_7, list_sum(last_14) AS sum_14, list_sum(last_28) AS sum_28, mean_7 - mean_28 AS trend_7_28
FROM windows
