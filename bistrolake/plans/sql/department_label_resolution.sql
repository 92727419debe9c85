WITH labels AS (
    SELECT *, if(department_name IN ('APARTADO', 'SUGERENCIAS'), NULL, {code: department_code, name: department_name})
        AS own
    FROM (SELECT DISTINCT venue_id, article_code, report_start, department_code, department_name FROM article_sales)
    WHERE COLUMNS(*) IS NOT NULL
), neighbours AS (
    SELECT *, last(own IGNORE NULLS) OVER (history ROWS UNBOUNDED PRECEDING) AS earlier,
        first(own IGNORE NULLS) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later,
        if(department_name = 'SUGERENCIAS', coalesce(earlier, later), coalesce(later, earlier)) AS resolved
    FROM labels
    WINDOW history AS (PARTITION BY venue_id, article_code ORDER BY report_start, department_code, department_name)
)
SELECT venue_id, article_code, report_start, department_code, department_name,
    coalesce(resolved.code, department_code) AS final_code, coalesce(resolved.name, department_name) AS final_name,
    resolved IS NULL AS always_temporary,
    list_sort(list_distinct(list(department_name) OVER (PARTITION BY venue_id, article_code))) AS label_set
FROM neighbours
