-- Each delivered file's columns against the declared ones.
-- uses: declared_columns, split_lines, line_cells
WITH expected AS (
    SELECT DISTINCT drop_id, file_name, column_name, true AS is_expected
    FROM csv_lines JOIN declared_columns USING (file_name)
), named AS (
    SELECT DISTINCT drop_id, file_name, unnest(fields) AS column_name, true AS is_named
    FROM split_lines
    WHERE line_no = 1
), uncastable AS (
    SELECT drop_id, file_name, column_name, count(*) AS n
    FROM line_cells
    WHERE well_formed AND fault LIKE 'bad_type:%'
    GROUP BY ALL
)
SELECT
    drop_id, file_name, column_name,
    CASE WHEN is_named IS NULL THEN 'missing' WHEN is_expected IS NULL THEN 'extra' WHEN n > 0 THEN 'mistyped'
        ELSE 'ok' END AS status,
    coalesce(n, 0) AS uncastable_rows
FROM expected
FULL JOIN named USING (drop_id, file_name, column_name)
LEFT JOIN uncastable USING (drop_id, file_name, column_name)
