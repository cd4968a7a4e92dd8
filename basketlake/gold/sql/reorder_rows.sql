-- The feature rows for each user's latest prior order and for their latest train order, told apart by target_set.
-- uses: silver_orders, silver_order_lines, product_features, click_features
WITH targets AS (
    SELECT eval_set AS target_set, user_id, order_id AS target_order_id, order_dow, order_hour_of_day
    FROM silver_orders
    WHERE eval_set IN ('prior', 'train')
    QUALIFY row_number() OVER (PARTITION BY eval_set, user_id ORDER BY order_number DESC, order_id DESC) = 1
), earlier_orders AS (
    SELECT *, count(*) OVER (PARTITION BY target_set, user_id) AS n_orders
    FROM (SELECT *, unnest(['prior', 'train']) AS target_set FROM silver_orders WHERE eval_set = 'prior') AS o
    WHERE NOT EXISTS (FROM targets AS t WHERE t.target_set = o.target_set AND t.target_order_id = o.order_id)
), pairs AS (
    SELECT
        target_set, user_id, product_id,
        count(*) OVER pair / n_orders AS user_product_reorder_rate,
        days_since_prior_order::DOUBLE AS days_since_last_purchase,
        count(*) OVER buyer / count(DISTINCT order_id) OVER buyer AS user_avg_order_size,
        avg(reordered) OVER product AS product_global_reorder_rate,
        avg(add_to_cart_order) OVER product AS add_to_cart_order_mean
    FROM earlier_orders JOIN silver_order_lines USING (order_id)
    WHERE line_set = 'prior'
    WINDOW
        pair AS (PARTITION BY target_set, user_id, product_id),
        buyer AS (PARTITION BY target_set, user_id),
        product AS (PARTITION BY target_set, product_id)
    QUALIFY row_number() OVER (pair ORDER BY order_number DESC, order_id DESC) = 1
), flags AS (
    SELECT line_set AS target_set, order_id AS target_order_id, product_id, reordered FROM silver_order_lines
)
SELECT
    target_set, user_id, product_id, target_order_id, p.* EXCLUDE (target_set, user_id, product_id),
    order_dow, order_hour_of_day, is_organic, department_encoded, aisle_encoded,
    coalesce(session_view_count, 0) AS session_view_count, view_to_purchase_ratio, coalesce(reordered, 0)::INT AS label
FROM pairs AS p
JOIN targets USING (target_set, user_id)
JOIN product_features USING (product_id)
LEFT JOIN click_features USING (user_id, product_id)
LEFT JOIN flags USING (target_set, target_order_id, product_id)
