-- The six raw tables as one.
SELECT 'basket_orders' AS table_name, * FROM basket_orders
UNION ALL BY NAME SELECT 'order_products_prior' AS table_name, * FROM order_products_prior
UNION ALL BY NAME SELECT 'order_products_train' AS table_name, * FROM order_products_train
UNION ALL BY NAME SELECT 'products' AS table_name, * FROM products
UNION ALL BY NAME SELECT 'aisles' AS table_name, * FROM aisles
UNION ALL BY NAME SELECT 'departments' AS table_name, * FROM departments
