-- The keys of the silver tables, under the names of their raw tables.
-- uses: silver_orders, silver_order_lines, silver_products
SELECT 'order_products_' || line_set AS table_name, order_id, product_id FROM silver_order_lines
UNION ALL SELECT 'basket_orders', order_id, NULL FROM silver_orders
UNION ALL SELECT 'products', NULL, product_id FROM silver_products
