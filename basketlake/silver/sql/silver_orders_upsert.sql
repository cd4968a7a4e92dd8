-- The clean orders with the first and last snapshot in which each was valid.
-- uses: valid_orders, silver_orders
SELECT *
FROM silver_orders
JOIN (SELECT order_id, min(run_date) AS first_seen, max(run_date) AS last_seen FROM valid_orders GROUP BY ALL)
    USING (order_id)
