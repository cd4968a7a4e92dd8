-- Each order line as it first came.
SELECT order_id, product_id, add_to_cart_order, reordered, run_date AS inserted_on
FROM order_products_prior
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY run_date, add_to_cart_order, reordered) = 1
