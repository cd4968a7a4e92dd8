-- The non-empty lines of the six source files with their fields, which are null if the quoting is broken.
-- uses: declared_columns
SELECT
    *,
    CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
FROM csv_lines
WHERE content <> '' AND file_name IN (SELECT file_name FROM declared_columns)
