-- Where each table's raw rows go.
-- uses: table_shapes, quarantine_by_reason, silver_keys
WITH counts AS (
    SELECT
        table_name,
        n_rows AS rows_in,
        (SELECT count(*) FROM quarantine_by_reason AS q WHERE q.table_name = t.table_name AND reasons[1] LIKE 'null%')
            AS null_key_rows,
        (SELECT count(*) FROM quarantine_by_reason AS q WHERE q.table_name = t.table_name AND reasons[1] LIKE 'bad%')
            AS out_of_range_rows,
        (SELECT count(*) FROM silver_keys AS s WHERE s.table_name = t.table_name) AS rows_out
    FROM table_shapes AS t
    WHERE table_name NOT IN ('aisles', 'departments')
)
SELECT * EXCLUDE (rows_out), rows_in - null_key_rows - out_of_range_rows - rows_out AS duplicate_rows, rows_out
FROM counts
