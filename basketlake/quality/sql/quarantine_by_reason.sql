-- The raw rows that fail a silver rule, with all the rules they fail.
-- uses: raw_rows
WITH kinds AS (
    SELECT
        *, table_name = 'basket_orders' AS is_order, table_name LIKE 'order_products%' AS is_line,
        table_name = 'products' AS is_product
    FROM raw_rows
)
SELECT
    table_name, run_date, order_id, user_id, product_id,
    list_filter([
        CASE WHEN (is_order OR is_line) AND order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN is_order AND user_id IS NULL THEN 'null_user_id' END,
        CASE WHEN is_order AND (order_dow BETWEEN 0 AND 6) IS NOT TRUE THEN 'bad_order_dow' END,
        CASE WHEN is_order AND (order_hour_of_day BETWEEN 0 AND 23) IS NOT TRUE THEN 'bad_order_hour_of_day' END,
        CASE WHEN (is_line OR is_product) AND product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN is_line AND (add_to_cart_order >= 1) IS NOT TRUE THEN 'bad_add_to_cart_order' END,
        CASE WHEN is_line AND (reordered IN (0, 1)) IS NOT TRUE THEN 'bad_reordered' END,
        CASE WHEN is_product AND product_name IS NULL THEN 'null_product_name' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM kinds
WHERE len(reasons) > 0
