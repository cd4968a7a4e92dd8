-- The newest copy of each product, with a clean name and clean labels.
-- uses: current_labels
SELECT
    product_id,
    product_name,
    trim(regexp_replace(lower(product_name), '[ \t-\r]+', ' ', 'g'), ' ') AS product_name_clean,
    aisle_id,
    trim(lower(a.label), ' ') AS aisle,
    department_id,
    trim(lower(d.label), ' ') AS department
FROM products
LEFT JOIN current_labels AS a ON a.dimension = 'aisles' AND a.id = aisle_id
LEFT JOIN current_labels AS d ON d.dimension = 'departments' AND d.id = department_id
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC, product_name, aisle_id, department_id) = 1
