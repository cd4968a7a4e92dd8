-- Clean products without an aisle or a department label.
-- uses: silver_products
SELECT
    count(*) AS n_products,
    count(*) - count(aisle) AS no_aisle,
    count(*) - count(department) AS no_department,
    no_aisle + no_department > 0 AS warn
FROM silver_products
