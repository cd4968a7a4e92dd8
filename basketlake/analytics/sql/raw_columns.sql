-- Each declared column of the raw tables, with its counts of rows, nulls, NaN and over-long values.
-- uses: declared_columns, raw_rows
WITH declared AS (
    SELECT replace(replace(replace(file_name, 'orders.', 'basket_orders.'), '.csv', ''), '__', '_') AS table_name, *
    FROM declared_columns
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT
    d.table_name, d.column_name, data_type, required, max_length,
    count(c.table_name) AS n_rows,
    count(c.table_name) - count(cell) AS n_nulls,
    count(*) FILTER (data_type = 'double' AND cell LIKE '%nan') AS n_nans,
    count(*) FILTER (length(cell) > max_length) AS n_too_long
FROM declared AS d LEFT JOIN cells AS c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY ALL
