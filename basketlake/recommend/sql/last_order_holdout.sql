-- Each user's purchases, split into their last order and the others.
-- uses: silver_orders, silver_order_lines
SELECT
    user_id, product_id, holdout_order_id, bool_or(order_id = holdout_order_id) AS in_truth,
    count(*) FILTER (order_id <> holdout_order_id) AS history_count
FROM (
    SELECT *, first(order_id) OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS holdout_order_id
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    WHERE eval_set = line_set
)
GROUP BY user_id, product_id, holdout_order_id
