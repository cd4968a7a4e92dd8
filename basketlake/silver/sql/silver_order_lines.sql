-- The newest valid copy of each prior and each train line.
SELECT * EXCLUDE (run_date)
FROM (
    SELECT 'prior' AS line_set, * FROM order_products_prior
    UNION ALL SELECT 'train', * FROM order_products_train
)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND reordered IN (0, 1) AND add_to_cart_order >= 1
QUALIFY row_number() OVER (
    PARTITION BY line_set, order_id, product_id ORDER BY run_date DESC, add_to_cart_order, reordered
) = 1
