-- The size of each join from lines to orders or products, before and after cleaning.
-- uses: raw_rows, silver_keys
WITH ids AS (
    FROM (
        SELECT 'bronze' AS zone, table_name, order_id, product_id FROM raw_rows
        UNION ALL SELECT 'silver', * FROM silver_keys
    ) UNPIVOT INCLUDE NULLS (id FOR parent IN (order_id AS orders, product_id AS products))
), matches AS (
    SELECT zone, parent, id, count(*) AS n FROM ids WHERE replace(table_name, 'basket_', '') = parent GROUP BY ALL
), lines AS (
    SELECT zone, replace(table_name, 'order_products_', '') || '_to_' || parent AS join_name, 1 AS line, n
    FROM ids LEFT JOIN matches USING (zone, parent, id)
), joins AS (
    SELECT zone, unnest(['prior_to_orders', 'train_to_orders', 'prior_to_products', 'train_to_products']) AS join_name
    FROM (VALUES ('bronze'), ('silver')) AS zones (zone)
)
SELECT
    zone, join_name, count(line) AS rows_in, coalesce(sum(coalesce(n, line)), 0)::BIGINT AS rows_out,
    count(line) - count(n) AS unmatched_rows, rows_in = rows_out AS passed
FROM joins LEFT JOIN lines USING (zone, join_name)
GROUP BY zone, join_name
