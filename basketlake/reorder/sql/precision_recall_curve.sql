-- Precision and recall of the user's repeat rate at every threshold.
-- uses: gold_reorder_features
WITH counts AS (
    SELECT
        pct::INT AS threshold_pct, count(label) AS n_predicted, count(*) FILTER (label = 1) AS tp,
        (SELECT count(*) FROM gold_reorder_features WHERE label = 1) AS positives
    FROM range(101) AS thresholds (pct) LEFT JOIN gold_reorder_features ON user_product_reorder_rate >= pct / 100
    GROUP BY pct
)
SELECT
    * EXCLUDE (positives),
    tp / greatest(n_predicted, 1) AS precision,
    tp / greatest(positives, 1) AS recall,
    2 * tp / greatest(n_predicted + positives, 1) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM counts
