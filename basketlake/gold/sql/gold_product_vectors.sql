-- TF-IDF weights of length 1 by product and term.
-- uses: silver_products
WITH counts AS (
    SELECT product_id, term, count(*)::INT AS tf
    FROM (
        SELECT
            product_id,
            unnest(regexp_extract_all(concat_ws(' ', product_name_clean, department, aisle), '[\pL\pN]+')) AS term
        FROM silver_products
    )
    GROUP BY ALL
), weighed AS (
    SELECT *, tf * ln(((SELECT count(*) FROM silver_products) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS raw
    FROM counts
)
SELECT product_id, term, tf, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY product_id)), 0), 0) AS weight
FROM weighed
