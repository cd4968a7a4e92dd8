-- The first sound line of each order and of each order line.
-- uses: checked_lines
SELECT
    replace(replace(file_name, '.csv', ''), '__', '_') AS table_name,
    cells['order_id']::BIGINT AS order_id,
    cells['user_id']::BIGINT AS user_id,
    cells['eval_set'] AS eval_set,
    cells['order_number']::INT AS order_number,
    cells['order_dow']::SMALLINT AS order_dow,
    cells['order_hour_of_day']::SMALLINT AS order_hour_of_day,
    cells['days_since_prior_order']::DOUBLE AS days_since_prior_order,
    cells['product_id']::BIGINT AS product_id,
    cells['add_to_cart_order']::SMALLINT AS add_to_cart_order,
    cells['reordered']::SMALLINT AS reordered
FROM checked_lines
WHERE file_name LIKE 'order%' AND len(reasons) = 0
QUALIFY row_number() OVER (PARTITION BY file_name, order_id, product_id ORDER BY drop_id, line_no) = 1
