-- The newest raw label of each aisle and department.
SELECT dimension, id, label
FROM (
    SELECT 'aisles' AS dimension, aisle_id AS id, aisle AS label, run_date FROM aisles
    UNION ALL SELECT 'departments', * FROM departments
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY run_date DESC, label) = 1
