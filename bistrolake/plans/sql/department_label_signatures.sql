SELECT venue_id, signature, label_count, always_temporary, count(*) AS article_count
FROM (
    SELECT venue_id, article_code, string_agg(DISTINCT department_name, ' + ' ORDER BY department_name) AS signature,
        count(DISTINCT department_name)::int AS label_count,
        bool_and(department_name IN ('APARTADO', 'SUGERENCIAS')) AS always_temporary
    FROM article_sales
    WHERE department_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
