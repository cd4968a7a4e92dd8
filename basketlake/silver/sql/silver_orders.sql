-- The newest valid copy of each order.
-- uses: valid_orders
SELECT * EXCLUDE (run_date) REPLACE (days_since_prior_order::FLOAT AS days_since_prior_order)
FROM valid_orders AS o
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY run_date DESC, user_id, eval_set, order_number, order_dow, order_hour_of_day, o.days_since_prior_order
) = 1
