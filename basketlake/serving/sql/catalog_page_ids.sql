-- The product ids on each exported page.
-- uses: silver_products
SELECT page_size, (earlier // page_size + 1)::INT AS page, total, list(product_id ORDER BY product_id) AS product_ids
FROM (
    SELECT
        product_id, row_number() OVER (ORDER BY product_id) - 1 AS earlier, count(*) OVER () AS total,
        unnest([500, 5]) AS page_size
    FROM silver_products
)
GROUP BY ALL
