-- Clean orders per evaluation set.
-- uses: silver_orders
SELECT eval_set, count(*) AS n_orders, (row_number() OVER (ORDER BY eval_set))::INT AS position
FROM silver_orders
GROUP BY eval_set
