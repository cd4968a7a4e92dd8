-- The share of prior lines that are reorders.
-- uses: silver_order_lines
SELECT count(*) AS n_lines, count(*) FILTER (reordered = 1) AS n_reordered, avg(reordered) AS reorder_rate
FROM silver_order_lines
WHERE line_set = 'prior'
