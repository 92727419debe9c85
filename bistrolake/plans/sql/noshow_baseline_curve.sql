-- uses: noshow_feature_table
WITH scored AS (
    SELECT is_no_show, coalesce(
        avg(is_no_show::int) FILTER (NOT is_test AND origin IS NOT NULL) OVER (PARTITION BY venue_id, origin),
        avg(is_no_show::int) FILTER (NOT is_test) OVER (), 0) AS score
    FROM noshow_feature_table
    QUALIFY is_test
), cuts AS (
    SELECT row_number() OVER (ORDER BY threshold DESC) AS cut_no, threshold,
        count(*) FILTER (score >= threshold AND is_no_show) AS true_positives,
        count(*) FILTER (score >= threshold AND NOT is_no_show) AS false_positives,
        count(*) FILTER (score < threshold AND is_no_show) AS false_negatives,
        count(*) FILTER (score < threshold AND NOT is_no_show) AS true_negatives,
        true_positives / (true_positives + false_positives) AS precision_rate,
        true_positives / nullif(true_positives + false_negatives, 0) AS recall,
        true_negatives / nullif(true_negatives + false_positives, 0) AS specificity,
        2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
    FROM (SELECT *, unnest((SELECT list(DISTINCT score) FROM scored)) AS threshold FROM scored)
    GROUP BY threshold
), steps AS (
    SELECT *, lag(recall, 1, 0) OVER down AS recall_before, lag(specificity, 1, 1) OVER down - specificity AS width
    FROM cuts
    WINDOW down AS (ORDER BY cut_no)
)
SELECT * EXCLUDE (recall_before, width), row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best,
    sum(width * (recall + recall_before) / 2) OVER () AS roc_auc,
    sum((recall - recall_before) * precision_rate + 0 * width) OVER () AS average_precision
FROM steps
