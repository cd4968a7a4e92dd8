-- Each user's prior orders, mean basket size and order to be predicted.
-- uses: silver_orders, purchase_history
WITH targets AS (
    SELECT user_id, order_id AS target_order_id, eval_set AS target_eval_set, order_dow, order_hour_of_day
    FROM silver_orders
    WHERE eval_set IN ('train', 'test')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
), sizes AS (
    SELECT user_id, count(*) / count(DISTINCT order_id) AS user_avg_order_size FROM purchase_history GROUP BY ALL
)
SELECT *
FROM (SELECT user_id, count(*) FILTER (eval_set = 'prior') AS n_prior_orders FROM silver_orders GROUP BY ALL)
LEFT JOIN sizes USING (user_id)
LEFT JOIN targets USING (user_id)
