-- The source schema: each file's columns with their type, whether they are required, and their length limit.
SELECT * FROM (VALUES
    ('orders.csv', 'order_id', 'bigint', true, NULL),
    ('orders.csv', 'user_id', 'bigint', true, NULL),
    ('orders.csv', 'eval_set', 'string', true, 10),
    ('orders.csv', 'order_number', 'int', true, NULL),
    ('orders.csv', 'order_dow', 'smallint', true, NULL),
    ('orders.csv', 'order_hour_of_day', 'smallint', true, NULL),
    ('orders.csv', 'days_since_prior_order', 'double', false, NULL),
    ('order_products__prior.csv', 'order_id', 'bigint', true, NULL),
    ('order_products__prior.csv', 'product_id', 'bigint', true, NULL),
    ('order_products__prior.csv', 'add_to_cart_order', 'smallint', true, NULL),
    ('order_products__prior.csv', 'reordered', 'smallint', true, NULL),
    ('order_products__train.csv', 'order_id', 'bigint', true, NULL),
    ('order_products__train.csv', 'product_id', 'bigint', true, NULL),
    ('order_products__train.csv', 'add_to_cart_order', 'smallint', true, NULL),
    ('order_products__train.csv', 'reordered', 'smallint', true, NULL),
    ('products.csv', 'product_id', 'bigint', true, NULL),
    ('products.csv', 'product_name', 'string', true, 500),
    ('products.csv', 'aisle_id', 'bigint', false, NULL),
    ('products.csv', 'department_id', 'bigint', false, NULL),
    ('aisles.csv', 'aisle_id', 'bigint', true, NULL),
    ('aisles.csv', 'aisle', 'string', true, 200),
    ('departments.csv', 'department_id', 'bigint', true, NULL),
    ('departments.csv', 'department', 'string', true, 100)
) AS declared (file_name, column_name, data_type, required, max_length)
