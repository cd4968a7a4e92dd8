-- The first sound line of each product, aisle and department.
-- uses: checked_lines
SELECT
    replace(file_name, '.csv', '') AS table_name,
    coalesce(cells['product_id'], cells['aisle_id'], cells['department_id'])::BIGINT AS id,
    coalesce(cells['product_name'], cells['aisle'], cells['department']) AS name,
    CASE WHEN file_name = 'products.csv' THEN cells['aisle_id']::BIGINT END AS aisle_id,
    CASE WHEN file_name = 'products.csv' THEN cells['department_id']::BIGINT END AS department_id
FROM checked_lines
WHERE file_name NOT LIKE 'order%' AND len(reasons) = 0
QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY drop_id, line_no) = 1
