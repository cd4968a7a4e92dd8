-- The overlap and multiplicity of the join keys between the raw tables.
-- uses: raw_rows
WITH relations (left_table, right_table, key_column) AS (VALUES
    ('order_products_prior', 'basket_orders', 'order_id'),
    ('order_products_train', 'basket_orders', 'order_id'),
    ('order_products_prior', 'products', 'product_id'),
    ('order_products_train', 'products', 'product_id'),
    ('products', 'aisles', 'aisle_id'),
    ('products', 'departments', 'department_id')
), ids AS (
    FROM raw_rows UNPIVOT (id FOR id_column IN (order_id, product_id, aisle_id, department_id))
), per_key AS (
    SELECT
        left_table, right_table, key_column, id,
        count(*) FILTER (table_name = left_table) AS l, count(*) FILTER (table_name = right_table) AS r
    FROM relations LEFT JOIN ids ON id_column = key_column
    GROUP BY ALL
)
SELECT
    left_table, right_table, key_column,
    count(*) FILTER (l > 0 AND r > 0) AS matched_keys,
    count(*) FILTER (l > 0 AND r = 0) AS left_only_keys,
    count(*) FILTER (l = 0 AND r > 0) AS right_only_keys,
    max(l) AS max_left_rows,
    max(r) AS max_right_rows
FROM per_key
GROUP BY ALL
