-- How well the user's repeat rate predicts a reorder, at threshold 0.5 and over all thresholds.
-- uses: gold_reorder_features
WITH ranked AS (
    SELECT
        label = 1 AS actual, score >= 0.5 AS predicted,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM (SELECT label, user_product_reorder_rate AS score FROM gold_reorder_features)
)
SELECT
    count(*) FILTER (predicted AND actual) AS tp,
    count(*) FILTER (predicted AND NOT actual) AS fp,
    count(*) FILTER (NOT predicted AND actual) AS fn,
    count(*) FILTER (NOT predicted AND NOT actual) AS tn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (avg(mid_rank) FILTER (actual) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
FROM ranked
