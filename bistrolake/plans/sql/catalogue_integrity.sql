-- uses: bronze_catalogue
WITH used (venue_id, check_name, code, master) AS (
    SELECT venue_id, 'article_department_unknown', department_code, 'departments'
    FROM bronze_catalogue WHERE dataset = 'articles'
    UNION ALL SELECT venue_id, 'sold_article_unknown', article_code, 'articles' FROM article_sales
    UNION ALL SELECT venue_id, 'menu_article_unknown', code, 'articles' FROM bronze_catalogue WHERE dataset = 'menu'
    UNION ALL SELECT venue_id, 'article_off_menu', code, 'menu' FROM bronze_catalogue WHERE dataset = 'articles'
), masters AS (
    SELECT venue_id, dataset AS master, list(code) AS known FROM bronze_catalogue GROUP BY ALL
)
SELECT venue_id, check_name, code, count(*) AS row_count
FROM used JOIN masters USING (venue_id, master)
WHERE NOT list_contains(known, code)
GROUP BY ALL
