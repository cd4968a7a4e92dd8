-- Orders and lines without a mandatory key.
-- uses: raw_rows
SELECT
    replace(r.table_name, 'basket_', '') AS table_name,
    run_date, order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
    product_id, add_to_cart_order, reordered,
    'null_mandatory_key in ' || replace(r.table_name, 'basket_', '') AS _rejection_reason
FROM raw_rows AS r
WHERE r.table_name LIKE '%order%' AND (order_id IS NULL OR coalesce(user_id, product_id) IS NULL)
