-- The true numbers of buyers and orders that the sketches estimate.
-- uses: purchase_history
SELECT level, label, count(*) AS n_lines, count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders
FROM (SELECT *, 'all' AS "all" FROM purchase_history) UNPIVOT (label FOR level IN (aisle, department, "all"))
GROUP BY ALL
