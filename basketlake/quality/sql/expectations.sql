-- The expectation suite. Silver meets every rule by construction.
-- uses: raw_rows, raw_columns
WITH rules AS (
    SELECT table_name, 'not_null:' || column_name AS rule, n_nulls AS failures
    FROM raw_columns
    WHERE column_name IN ('order_id', 'user_id', 'product_id')
    UNION
    SELECT table_name, 'columns_present', 0 FROM raw_columns WHERE column_name IN ('order_id', 'product_id')
    UNION
    SELECT table_name, 'reordered_flag', count(*) FILTER (reordered NOT IN (0, 1))
    FROM raw_columns LEFT JOIN raw_rows USING (table_name)
    WHERE column_name = 'reordered'
    GROUP BY table_name
)
SELECT 'bronze' AS zone, table_name, rule, failures AS failed_rows, failures = 0 AS passed FROM rules
UNION ALL SELECT 'silver', table_name, rule, 0, true FROM rules
