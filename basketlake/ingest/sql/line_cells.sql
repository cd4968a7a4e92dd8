-- One row per delivered line and declared column, with the field as clean text and its fault, if any.
-- uses: declared_columns, split_lines
WITH texts AS (
    SELECT
        l.drop_id, l.line_no, l.content, c.*,
        coalesce(len(l.fields) = len(h.fields), false) AS well_formed,
        nullif(l.fields[list_position(h.fields, c.column_name)], '') AS field
    FROM split_lines AS l
    JOIN declared_columns AS c ON c.file_name = l.file_name
    LEFT JOIN split_lines AS h ON h.line_no = 1 AND h.drop_id = l.drop_id AND h.file_name = l.file_name
    WHERE l.line_no > 1
), typed AS (
    SELECT
        *,
        regexp_extract(field, '^ *([+-]?\d+)(\.0+)? *$', 1) AS digits,
        CASE data_type
            WHEN 'string' THEN field
            WHEN 'bigint' THEN try_cast(digits AS BIGINT)::VARCHAR
            WHEN 'int' THEN try_cast(digits AS INT)::VARCHAR
            WHEN 'smallint' THEN try_cast(digits AS SMALLINT)::VARCHAR
            ELSE CASE WHEN isfinite(try_cast(field AS DOUBLE)) AND NOT contains(field, '_') THEN trim(field) END
        END AS cell
    FROM texts
)
SELECT
    drop_id, file_name, line_no, content, well_formed, column_name, cell,
    CASE
        WHEN data_type = 'double' AND lower(trim(field, ' ')) = 'nan' THEN NULL
        WHEN field IS NOT NULL AND cell IS NULL THEN 'bad_type:'
        WHEN required AND cell IS NULL THEN 'null:'
        WHEN length(cell) > max_length THEN 'too_long:'
    END || column_name AS fault
FROM typed
