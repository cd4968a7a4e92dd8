-- The users with broken order numbers, empty prior orders or wrong reorder flags.
-- uses: silver_orders, purchase_history
WITH wrong AS (
    SELECT user_id
    FROM purchase_history
    QUALIFY (reordered = 0) <> (
        row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_number NULLS FIRST, order_id) = 1
    )
), users AS (
    SELECT
        user_id,
        count(*) AS n_orders,
        greatest(max(order_number), 0) - count(DISTINCT order_number) FILTER (order_number > 0) AS missing_numbers,
        count(*) - count(DISTINCT order_number) FILTER (order_number > 0) AS bad_numbers,
        count(*) FILTER (eval_set = 'prior' AND order_id NOT IN (SELECT order_id FROM purchase_history))
            AS empty_orders,
        (SELECT count(*) FROM wrong WHERE wrong.user_id = o.user_id) AS wrong_flags
    FROM silver_orders AS o
    GROUP BY user_id
)
SELECT * FROM users WHERE missing_numbers + bad_numbers + empty_orders + wrong_flags > 0
