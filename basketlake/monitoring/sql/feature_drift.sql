-- Each feature's population stability index between the fitting rows and the train orders' rows.
-- uses: feature_values
WITH features AS (
    SELECT unnest([
        'user_product_reorder_rate', 'days_since_last_purchase', 'user_avg_order_size', 'product_global_reorder_rate',
        'add_to_cart_order_mean', 'order_dow', 'order_hour_of_day', 'is_organic', 'department_encoded',
        'aisle_encoded', 'session_view_count', 'view_to_purchase_ratio'
    ]) AS feature
), bounds AS (
    SELECT
        feature,
        min(value) FILTER (target_set = 'prior') AS lo, max(value) FILTER (target_set = 'prior') AS hi,
        count(*) FILTER (target_set = 'prior') AS n_baseline, count(*) FILTER (target_set = 'train') AS n_current
    FROM features LEFT JOIN feature_values USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT
        feature, n_baseline, n_current,
        CASE
            WHEN value IS NULL THEN -1 WHEN value < lo THEN -2 WHEN lo IS NULL OR value > hi THEN -3
            WHEN hi = lo THEN 0 ELSE least(9, floor(10 * (value - lo) / (hi - lo) + 1e-9))
        END AS bin,
        greatest(count(*) FILTER (target_set = 'prior') / n_baseline, 1e-6) AS b,
        greatest(count(*) FILTER (target_set = 'train') / n_current, 1e-6) AS c
    FROM bounds LEFT JOIN feature_values USING (feature)
    GROUP BY feature, n_baseline, n_current, bin
)
SELECT
    feature, n_baseline, n_current,
    sum((c - b) * ln(c / b)) FILTER (n_baseline > 0 AND n_current > 0) AS psi, coalesce(psi > 0.2, false) AS drifted
FROM shares
GROUP BY feature, n_baseline, n_current
