-- uses: noshow_feature_table
WITH numbers AS (
    SELECT *, min(value) OVER variable AS lowest, quantile_cont(value, [0.2, 0.4, 0.6, 0.8]) OVER variable AS edges
    FROM (SELECT is_no_show, people, lead_hours, same_shift_bookings FROM noshow_feature_table)
    UNPIVOT (value FOR variable_name IN (people, lead_hours, same_shift_bookings))
    WINDOW variable AS (PARTITION BY variable_name)
), categorised AS (
    SELECT variable_name, category, is_no_show
    FROM noshow_feature_table UNPIVOT (category FOR variable_name IN (origin, shift, dining_zone))
    UNION ALL
    SELECT variable_name, len([edge FOR edge IN edges IF edge > lowest AND value > edge + 1e-9])::varchar, is_no_show
    FROM numbers
), categories AS (
    SELECT variable_name, count(*) AS size, count(*) FILTER (is_no_show) AS no_shows,
        count(*) OVER variable AS categories, sum(no_shows) OVER variable / sum(size) OVER variable AS rate
    FROM categorised
    GROUP BY variable_name, category
    WINDOW variable AS (PARTITION BY variable_name)
)
SELECT variable_name, sum(size)::bigint AS row_count, count(*)::int AS category_count,
    sum(greatest(abs(no_shows - size * rate) - if(categories = 2, 0.5, 0), 0) ** 2
        / nullif(size * rate * (1 - rate), 0))
        FILTER (categories > 1) AS chi_square,
    sqrt(chi_square / row_count) AS cramers_v,
    (row_number() OVER (ORDER BY cramers_v DESC NULLS LAST, variable_name))::int AS association_rank
FROM categories
GROUP BY variable_name
