-- The answer to each request for one product.
-- uses: silver_products, current_labels
SELECT
    request_id, r.product_id, p.product_id IS NOT NULL AS found, product_name,
    p.aisle_id, a.label AS aisle, p.department_id, d.label AS department
FROM api_requests AS r
LEFT JOIN silver_products AS p ON p.product_id = r.product_id
LEFT JOIN current_labels AS a ON a.dimension = 'aisles' AND a.id = p.aisle_id
LEFT JOIN current_labels AS d ON d.dimension = 'departments' AND d.id = p.department_id
WHERE route = 'detail'
