-- Each delivered line with its cells by column and all the constraints that it breaks.
-- uses: line_cells
WITH loaded_ids AS (
    SELECT DISTINCT column_name, cell, true AS loaded
    FROM line_cells
    WHERE file_name IN ('aisles.csv', 'departments.csv') AND well_formed
    QUALIFY count(fault) OVER (PARTITION BY drop_id, file_name, line_no) = 0
), faults AS (
    SELECT * REPLACE (
        CASE WHEN file_name = 'products.csv' AND column_name IN ('aisle_id', 'department_id')
            AND cell IS NOT NULL AND loaded IS NULL THEN 'unknown:' || column_name ELSE fault END AS fault
    )
    FROM line_cells LEFT JOIN loaded_ids USING (column_name, cell)
)
SELECT
    drop_id, file_name, line_no, content,
    map(list(column_name ORDER BY column_name), list(cell ORDER BY column_name)) AS cells,
    CASE WHEN well_formed THEN coalesce(list(fault ORDER BY fault) FILTER (fault IS NOT NULL), [])
        ELSE ['malformed'] END AS reasons
FROM faults
GROUP BY drop_id, file_name, line_no, content, well_formed
