-- Each pair's reorder rate and the gap before its last purchase.
-- uses: purchase_history, user_features
SELECT
    user_id, product_id, count(*) OVER pair AS n_purchases, n_purchases / n_prior_orders AS user_product_reorder_rate,
    order_id AS last_order_id, days_since_prior_order::DOUBLE AS days_since_last_purchase
FROM purchase_history JOIN user_features USING (user_id)
WINDOW pair AS (PARTITION BY user_id, product_id)
QUALIFY row_number() OVER (pair ORDER BY order_number DESC, order_id DESC) = 1
