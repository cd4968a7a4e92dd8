-- Each raw column's type and its counts of nulls and NaN.
-- uses: raw_columns
SELECT table_name, column_name, data_type, n_rows, n_nulls, n_nans FROM raw_columns
UNION SELECT table_name, 'run_date', 'date', n_rows, 0, 0 FROM raw_columns
