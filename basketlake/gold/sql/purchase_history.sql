-- The lines of prior orders with their order and their product.
-- uses: silver_orders, silver_order_lines, silver_products
SELECT
    order_id, product_id, add_to_cart_order, reordered, user_id, order_number, order_dow, order_hour_of_day,
    days_since_prior_order, product_name_clean, aisle, department
FROM silver_order_lines JOIN silver_orders USING (order_id) LEFT JOIN silver_products USING (product_id)
WHERE line_set = 'prior' AND eval_set = 'prior'
