-- Bronze orders that meet the silver rules, with every copy still there.
SELECT * REPLACE (
    nullif(eval_set, '') AS eval_set,
    CASE WHEN NOT isnan(days_since_prior_order) THEN days_since_prior_order END AS days_since_prior_order
)
FROM basket_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL
    AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
