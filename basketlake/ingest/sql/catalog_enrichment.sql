-- The clean and the delivered products together, each column from the clean one unless it is null there.
-- uses: silver_products, load_catalog_files
WITH delivered AS (
    SELECT p.id, p.name, trim(lower(a.name), ' ') AS aisle, trim(lower(d.name), ' ') AS department
    FROM load_catalog_files AS p
    LEFT JOIN load_catalog_files AS a ON a.table_name = 'aisles' AND a.id = p.aisle_id
    LEFT JOIN load_catalog_files AS d ON d.table_name = 'departments' AND d.id = p.department_id
    WHERE p.table_name = 'products'
), paired AS (
    SELECT
        coalesce(s.product_id, f.id) AS product_id,
        CASE WHEN f.id IS NULL THEN 'silver' WHEN s.product_id IS NULL THEN 'file' ELSE 'both' END AS origin,
        [s.product_name, s.aisle, s.department] AS own, [f.name, f.aisle, f.department] AS other,
        ['product_name', 'aisle', 'department'] AS fields
    FROM silver_products AS s FULL JOIN delivered AS f ON s.product_id = f.id
)
SELECT
    product_id, origin, coalesce(own[1], other[1]) AS product_name, coalesce(own[2], other[2]) AS aisle,
    coalesce(own[3], other[3]) AS department,
    [fields[i] FOR i IN [1, 2, 3] IF own[i] IS NULL AND other[i] IS NOT NULL] AS filled,
    [fields[i] FOR i IN [1, 2, 3] IF own[i] IS NULL AND other[i] IS NULL] AS missing
FROM paired
