-- Each product's reorder rate, mean cart position, organic flag and category codes.
-- uses: purchase_history, silver_products
WITH bought AS (
    SELECT product_id, count(*) AS n, avg(reordered) AS rate, avg(add_to_cart_order) AS position
    FROM purchase_history
    GROUP BY ALL
)
SELECT
    product_id,
    coalesce(n, 0) AS n_purchases,
    rate AS product_global_reorder_rate,
    position AS add_to_cart_order_mean,
    coalesce(regexp_matches(product_name_clean, '(^|[^\pL\pN])organic($|[^\pL\pN])'), false)::INT AS is_organic,
    (SELECT count(DISTINCT department) FROM silver_products WHERE (department < p.department) IS NOT FALSE)::INT
        AS department_encoded,
    (SELECT count(DISTINCT aisle) FROM silver_products WHERE (aisle < p.aisle) IS NOT FALSE)::INT
        AS aisle_encoded
FROM silver_products AS p FULL JOIN bought USING (product_id)
