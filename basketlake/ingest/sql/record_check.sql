-- Each catalog record's failing fields.
-- uses: catalog_records
SELECT
    response_id, position, endpoint,
    list_filter([
        CASE WHEN id IS NULL THEN endpoint[:-2] || '_id' END,
        CASE WHEN name IS NULL THEN replace(endpoint[:-2], 'product', 'product_name') END,
        CASE WHEN endpoint = 'products' AND aisle_id IS NULL THEN 'aisle_id' END,
        CASE WHEN endpoint = 'products' AND department_id IS NULL THEN 'department_id' END
    ], lambda field: field IS NOT NULL) AS failed_fields,
    len(failed_fields) = 0 AS valid
FROM catalog_records
