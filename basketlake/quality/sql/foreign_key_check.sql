-- Products whose aisle or department is not in the same snapshot.
SELECT run_date, product_id, 'aisle_id' AS column_name, aisle_id AS missing_id
FROM products ANTI JOIN aisles USING (run_date, aisle_id)
WHERE aisle_id IS NOT NULL
UNION ALL
SELECT run_date, product_id, 'department_id', department_id
FROM products ANTI JOIN departments USING (run_date, department_id)
WHERE department_id IS NOT NULL
