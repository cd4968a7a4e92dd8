-- Each raw column's share of missing values against its threshold.
-- uses: raw_columns
SELECT
    table_name, column_name, n_nulls + n_nans AS n_missing, n_missing / greatest(n_rows, 1) AS null_rate,
    (CASE column_name WHEN 'days_since_prior_order' THEN 0.2 ELSE 0.01 END)::DOUBLE AS threshold,
    null_rate <= threshold AS passed
FROM raw_columns
