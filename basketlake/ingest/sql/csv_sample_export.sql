-- The header and the first 1,000 non-empty lines of each source file's earliest delivery.
-- uses: declared_columns
WITH earliest AS (
    SELECT * FROM csv_lines
    WHERE file_name IN (SELECT file_name FROM declared_columns)
    QUALIFY drop_id = min(drop_id) OVER (PARTITION BY file_name)
)
SELECT
    replace(file_name, '.csv', '_sample.csv') AS sample_name,
    (count(*) FILTER (line_no > 1) OVER (PARTITION BY file_name ORDER BY line_no))::INT AS position,
    content
FROM earliest
WHERE line_no = 1 OR line_no > 1 AND content <> ''
QUALIFY position <= 1000
