-- The numbers of rows and columns of the raw tables.
-- uses: column_profile
SELECT table_name, n_rows, count(*)::INT AS n_columns FROM column_profile GROUP BY ALL
