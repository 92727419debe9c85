SELECT venue_id, article_code, count(*) AS row_count, avg(price) AS mean_price, min(price) AS min_price,
    max(price) AS max_price, if(stddev_samp(price) < 1e-6, 0, stddev_samp(price)) AS price_std,
    price_std / mean_price AS price_cv, count(*) FILTER (price < 0.01) AS near_zero_rows,
    bool_or(regexp_matches(upper(article_name), 'OTROS|VARIOS|DESCRIPCIÓN|SURTIDO|GENERICO|GENÉRICO')) AS is_generic
FROM (SELECT *, amount / units AS price FROM article_sales WHERE units > 0 AND amount > 0)
GROUP BY venue_id, article_code
