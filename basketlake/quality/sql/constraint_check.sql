-- Violations of the not-null, length and primary-key constraints.
-- uses: raw_rows, raw_columns
WITH keyed AS (
    SELECT table_name, run_date, CASE table_name
        WHEN 'basket_orders' THEN order_id::VARCHAR
        WHEN 'products' THEN product_id::VARCHAR
        WHEN 'aisles' THEN aisle_id::VARCHAR
        WHEN 'departments' THEN department_id::VARCHAR
        ELSE order_id || '/' || product_id
    END AS key
    FROM raw_rows
), counts AS (
    SELECT table_name, 'not_null:' || column_name AS rule, n_nulls AS violations FROM raw_columns WHERE required
    UNION ALL
    SELECT table_name, 'max_length:' || column_name, n_too_long FROM raw_columns WHERE max_length IS NOT NULL
    UNION ALL
    SELECT table_name, 'primary_key', count(key) - count(DISTINCT run_date || '/' || key)
    FROM (SELECT DISTINCT table_name FROM raw_columns) LEFT JOIN keyed USING (table_name)
    GROUP BY table_name
)
SELECT *, violations = 0 AS passed FROM counts
