-- The share of each department's prior lines that are reorders.
-- uses: silver_order_lines, silver_products
SELECT department, count(*) AS n_lines, count(*) FILTER (reordered = 1) AS n_reordered, avg(reordered) AS reorder_rate
FROM silver_order_lines LEFT JOIN silver_products USING (product_id)
WHERE line_set = 'prior'
GROUP BY ALL
